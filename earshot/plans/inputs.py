"""Cleaned views of the raw inputs, in the schemas that the operators expect."""

from functools import cached_property
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from earshot.operators import catalog, cleaning, listening
from earshot.sources.workspace import materialize


class Source(Protocol):
    """Provides the four raw inputs. See ``sources.files.RawFiles`` or ``sources.tables.Tables``."""

    spark: SparkSession

    def plays(self) -> DataFrame: ...
    def song_metadata(self) -> DataFrame: ...
    def notification_artists(self) -> DataFrame: ...
    def notification_clicks(self) -> DataFrame: ...


class Inputs:
    """Cleaned views of a source. Each input is loaded lazily on first access."""

    def __init__(self, source: Source):
        self.source = source

    @cached_property
    def plays(self) -> DataFrame:
        """Plays with a non-empty ``user_id`` and ``song_id``."""
        return cleaning.clean_plays(self.source.plays())

    @cached_property
    def catalog(self) -> DataFrame:
        """The parsed song catalog, one row per line: ``song_id, artist_ids``."""
        return catalog.parse_catalog(self.source.song_metadata())

    @cached_property
    def credits(self) -> DataFrame:
        """Credit counts per song and artist: ``song_id, artist_id, credits``."""
        return catalog.count_credits(self.catalog)

    @cached_property
    def subjects(self) -> DataFrame:
        """Distinct ``notify_id, artist_id`` pairs."""
        return cleaning.get_notification_artist_pairs(
            self.source.notification_artists()
        )

    @cached_property
    def clicks(self) -> DataFrame:
        """Clicks with a non-empty ``notify_id`` and ``user_id``."""
        return cleaning.clean_clicks(self.source.notification_clicks())

    @cached_property
    def user_listens(self) -> DataFrame:
        """Listen counts per user and artist: ``user_id, artist_id, listens``."""
        return listening.count_user_artist_listens(self.plays, self.credits)


class CountedInputs(Inputs):
    """Pre-aggregates plays for jobs that scan them repeatedly and need no timestamps or dates."""

    @cached_property
    def plays(self) -> DataFrame:
        """Materialized play counts: ``user_id, song_id, frequency``."""
        return materialize(
            listening.play_counts(cleaning.clean_plays(self.source.plays()))
        )
