"""Approximate reach and activity queries backed by bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import sketches
from earshot.plans.inputs import Inputs
from earshot.sources.store import TableStore
from earshot.sources.tables import Tables
from earshot.sources.workspace import new_output_path


def approx_artist_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct listeners per artist."""
    inputs = Inputs(Tables(spark, folder))
    return sketches.estimate_artist_reach(
        sketches.build_listener_sketches(inputs.plays, inputs.credits)
    )


def approx_notification_reach(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Estimate the number of distinct listeners across each notification's artists.

    One sketch per artist is saved at ``output``. Later calls with the same ``output`` reuse those
    sketches to estimate the reach of new notifications without scanning plays.
    """
    inputs = Inputs(Tables(spark, folder))
    artist_sketches = TableStore(
        spark, output or new_output_path(spark, "artist-sketches")
    ).stage(
        "sketches",
        lambda: sketches.build_listener_sketches(inputs.plays, inputs.credits),
    )
    return sketches.estimate_notification_reach(artist_sketches, inputs.subjects)


def approx_activity_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of plays per user-song pair, songs per user and users per song."""
    return sketches.estimate_activity_quantiles(Inputs(Tables(spark, folder)).plays)


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy hitters: hit songs and shared accounts with enough plays to skew the segments."""
    return sketches.find_heavy_hitters(Inputs(Tables(spark, folder)).plays)
