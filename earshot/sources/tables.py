"""Readers for the input Parquet tables stored under a common directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from earshot.sources import schemas
from earshot.sources.files import BYTES_PER_BATCH


@dataclass(frozen=True)
class Tables:
    """Readers for ``<folder>/<table>.parquet``, each a single file or a directory of files."""

    spark: SparkSession
    folder: str

    def plays(self) -> DataFrame:
        """Read the clickstream, with one row per play event."""
        return self._read("plays", schemas.PLAYS)

    def song_metadata(self) -> DataFrame:
        """Read the catalog, where each line lists a song followed by its artists."""
        return self._read("song_metadata", schemas.SONG_METADATA)

    def notification_artists(self) -> DataFrame:
        """Read the notification-to-artist mapping."""
        return self._read("notification_artists", schemas.NOTIFICATION_ARTISTS)

    def notification_clicks(self) -> DataFrame:
        """Read notification clicks, with one row per click event."""
        return self._read("notification_clicks", schemas.NOTIFICATION_CLICKS)

    def listener_segments(self) -> DataFrame:
        """Read predefined segment assignments, with one row per listener."""
        return self._read("listener_segments", schemas.LISTENER_SEGMENTS)

    def song_releases(self) -> DataFrame:
        """Read song release announcements and artist credit corrections."""
        return self._read("song_releases", schemas.SONG_RELEASES)

    def play_feed(self) -> DataFrame:
        """Read raw clickstream lines not yet ingested into ``plays``."""
        return self._read("play_feed", schemas.FEED_LINES)

    def click_feed(self) -> DataFrame:
        """Read raw click lines not yet ingested into ``notification_clicks``."""
        return self._read("click_feed", schemas.FEED_LINES)

    def embeddings(self) -> DataFrame:
        """Read precomputed feature vectors, each with an optional cluster label."""
        return self._read("embeddings", schemas.EMBEDDINGS)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")


@dataclass(frozen=True)
class StreamingTables(Tables):
    """Streaming readers for the same tables, which pick up new files as they arrive."""

    bytes_per_batch: int = BYTES_PER_BATCH

    def _read(self, table: str, schema: str) -> DataFrame:
        reader = self.spark.readStream.schema(schema)
        # A plain streaming source path must be a directory; a glob can also match a single file.
        path_glob = f"{self.folder}/{{{table}.parquet}}"
        return reader.option("maxBytesPerTrigger", self.bytes_per_batch).parquet(
            path_glob
        )
