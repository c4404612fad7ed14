"""Queries for top artists per user and artist similarity based on shared fans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from earshot.operators import listening, similarity
from earshot.plans.inputs import Inputs
from earshot.sources.tables import Tables


def user_top_artists(spark: SparkSession, folder: str, count: int = 3) -> DataFrame:
    """Return each user's top ``count`` artists with their share of that user's listens."""
    top_artists = listening.rank_user_artists(
        Inputs(Tables(spark, folder)).user_listens, count
    )
    share = (col("listens") / col("total")).alias("share")
    return top_artists.select("user_id", "place", "artist_id", "listens", share)


def similar_artists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each artist's five most similar artists by Jaccard similarity of their fans."""
    fans = similarity.find_fans(Inputs(Tables(spark, folder)).user_listens)
    return similarity.find_similar_artists(fans)


def similar_artist_audience(spark: SparkSession, folder: str) -> DataFrame:
    """Count the users and clickers each notification gains by including fans of similar artists."""
    inputs = Inputs(Tables(spark, folder))
    fans = similarity.find_fans(inputs.user_listens)
    return similarity.measure_audience_expansion(fans, inputs.subjects, inputs.clicks)


def artist_communities(spark: SparkSession, folder: str) -> DataFrame:
    """Group artists into connected components based on shared fans.

    The communities serve as a proxy for genres, which the dataset does not include.
    """
    fans = similarity.find_fans(Inputs(Tables(spark, folder)).user_listens)
    return similarity.find_artist_communities(fans)
