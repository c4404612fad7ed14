"""Campaign plans that derive targets, notification routes and CTR from listener segments.

Segments often share a top artist, and the two strategies handle this differently. They differ in
both audience and CTR definition, so their metrics are not comparable.
"""

from abc import ABC, abstractmethod
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import audience, cleaning, ctr, listening, targeting
from earshot.plans.inputs import Inputs
from earshot.sources.tables import Tables


class Campaign(ABC):
    """Lazy campaign DataFrames. Pass precomputed ``targets`` to avoid scanning plays."""

    def __init__(
        self, inputs: Inputs, segments: DataFrame, targets: DataFrame | None = None
    ):
        self.inputs = inputs
        self.segments = segments
        self._saved_targets = targets

    @classmethod
    def from_tables(cls, spark: SparkSession, folder: str) -> Self:
        """Create a campaign from a folder of Parquet tables, using its ``listener_segments``."""
        tables = Tables(spark, folder)
        return cls(Inputs(tables), tables.listener_segments())

    @cached_property
    def listens(self) -> DataFrame:
        """Listen counts per segment and artist: ``segment_id, artist_id, listens``."""
        inputs = self.inputs
        return listening.count_segment_artist_listens(
            inputs.plays, inputs.credits, self.segments
        )

    @cached_property
    def targets(self) -> DataFrame:
        """Segments to notify, each with its target artist."""
        return (
            self.choose(self.listens)
            if self._saved_targets is None
            else self._saved_targets
        )

    @cached_property
    def clicks(self) -> DataFrame:
        """Clicks filtered to known notifications."""
        return cleaning.filter_to_known_notifications(
            self.inputs.clicks, self.inputs.subjects
        )

    @staticmethod
    @abstractmethod
    def choose(listens: DataFrame) -> DataFrame:
        """Select targets from listen counts per segment and artist."""

    @property
    @abstractmethod
    def routes(self) -> DataFrame:
        """Mapping of each notification to its target segments."""

    @property
    @abstractmethod
    def rates(self) -> DataFrame:
        """One row per notification with its counts and its ``ctr``."""


class MergedCampaign(Campaign):
    """Merges segments that share a top artist. CTR is distinct clickers divided by recipients."""

    @staticmethod
    def choose(listens: DataFrame) -> DataFrame:
        return targeting.choose_targets(listens)

    @property
    def routes(self) -> DataFrame:
        return audience.route_notifications(self.inputs.subjects, self.targets)

    @property
    def response(self) -> DataFrame:
        """Recipient and clicker counts per route."""
        return ctr.count_route_responses(self.routes, self.segments, self.clicks)

    @property
    def rates(self) -> DataFrame:
        return ctr.compute_ctr_by_users(self.response)


class ExclusiveCampaign(Campaign):
    """Keeps only the target segment with the most listens for each artist.

    CTR is click rows divided by send rows.
    """

    @staticmethod
    def choose(listens: DataFrame) -> DataFrame:
        return targeting.keep_one_segment_per_artist(targeting.choose_targets(listens))

    @property
    def routes(self) -> DataFrame:
        return audience.route_with_unmatched(self.inputs.subjects, self.targets)

    @property
    def rates(self) -> DataFrame:
        return ctr.compute_ctr_by_click_rows(self.routes, self.segments, self.clicks)
