"""Queries that incrementally update stored tables from the feeds.

Reports compare against the historical baseline rather than the previous update. Rerunning with the
same ``output``, or processing a feed in several batches, therefore produces the same rows.
"""

from pyspark.sql import DataFrame, SparkSession

from earshot.plans.campaign import MergedCampaign
from earshot.plans.id_registry import IdRegistry
from earshot.plans.inputs import Inputs
from earshot.plans.running_totals import ClickRates, SegmentTargets
from earshot.plans.song_catalog import SongCatalog
from earshot.sources.files import parse_click_lines, usable_plays
from earshot.sources.tables import Tables
from earshot.sources.workspace import new_output_path


def extend_id_indexes(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Extend the stored user and song indexes with new IDs from the play feed and return them."""
    tables = Tables(spark, folder)
    registry = IdRegistry(spark, output or new_output_path(spark, "id-indexes"))
    registry.add_once(tables.plays(), "history")
    registry.add(usable_plays(tables.play_feed()))
    return registry.read()


def upsert_song_catalog(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Upsert each song's latest release or credit correction and return the updated catalog."""
    tables = Tables(spark, folder)
    song_catalog = SongCatalog(spark, output or new_output_path(spark, "song-catalog"))
    song_catalog.start_from(Inputs(tables).catalog)
    song_catalog.add(tables.song_releases())
    return song_catalog.read()


def refresh_segment_artists(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the play feed into the stored totals and report top artist changes per segment."""
    tables = Tables(spark, folder)
    path = output or new_output_path(spark, "segment-targets")
    targets = SegmentTargets(
        spark, path, Inputs(tables).credits, tables.listener_segments()
    )
    targets.start_from(tables.plays())
    targets.add_files(tables.play_feed(), usable_plays)
    return targets.changes()


def merge_click_feed_ctr(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Merge the click feed into the stored clickers and return the CTR per notification."""
    tables = Tables(spark, folder)
    campaign = MergedCampaign.from_tables(spark, folder)
    path = output or new_output_path(spark, "click-rates")
    rates = ClickRates(spark, path, campaign.routes, campaign.segments)
    rates.start_from(tables.notification_clicks())
    rates.add(parse_click_lines(tables.click_feed()))
    return rates.read()
