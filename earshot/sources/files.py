"""Readers for raw log files. A path may be a file, a directory or a glob on any Hadoop storage.

The CSV inputs have no header, so fields are mapped by position. Double-quoted fields may contain
commas, empty and missing fields are null, extra fields are dropped and whitespace is not trimmed.

By default each record is one line, which keeps files splittable. With ``multiline``, quoted fields
may also contain line breaks, and each file is read by a single task.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    lit,
    replace,
    trim,
    url_decode,
    when,
)

from earshot.functions.text import all_non_empty
from earshot.sources import schemas

# Quotes inside a quoted field are escaped by doubling; backslashes are literal.
CSV_DIALECT = {"quote": '"', "escape": '"'}

# Approximate micro-batch size when processing a backlog of input files.
BYTES_PER_BATCH = 256 * 2**30


def _read_csv(
    spark: SparkSession, path: str, schema: str, multiline: bool
) -> DataFrame:
    return (
        spark.read.schema(schema).options(**CSV_DIALECT, multiLine=multiline).csv(path)
    )


def read_plays(spark: SparkSession, path: str, multiline: bool = False) -> DataFrame:
    """Click-stream CSV as ``user_id, play_ts, song_id, play_date``."""
    return _read_csv(spark, path, schemas.PLAYS, multiline)


def read_notification_artists(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read notification CSV as ``notify_id, artist_id``."""
    return _read_csv(spark, path, schemas.NOTIFICATION_ARTISTS, multiline)


def read_notification_clicks(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read notification click CSV as ``notify_id, user_id, click_date``."""
    return _read_csv(spark, path, schemas.NOTIFICATION_CLICKS, multiline)


def read_song_metadata(spark: SparkSession, path: str) -> DataFrame:
    """Read variable-length catalog records as a ``line`` column for ``operators.catalog`` to parse."""
    return spark.read.text(path).select(col("value").alias("line"))


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file_path, file_name, line``, for jobs that need row provenance."""
    # Spark percent-encodes the file name except for "+", which url_decode would turn into a space.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    line = col("value").alias("line")
    return spark.read.text(path).select(
        "_metadata.file_path", file_name.alias("file_name"), line
    )


def stream_plays(
    spark: SparkSession, path: str, bytes_per_batch: int = BYTES_PER_BATCH
) -> DataFrame:
    """Stream clickstream CSV files from a directory or glob as they arrive."""
    reader = spark.readStream.schema(schemas.PLAYS).options(**CSV_DIALECT)
    return reader.option("maxBytesPerTrigger", bytes_per_batch).csv(path)


def _parse_csv_fields(lines: DataFrame, schema: str) -> DataFrame:
    # Wrap from_csv in a generator so it runs once per line, not again in each pushed-down filter.
    return lines.select("*", inline(array(from_csv("line", schema, CSV_DIALECT))))


def usable_plays(lines: DataFrame) -> DataFrame:
    """Parse clickstream lines and keep the plays with a non-empty ``user_id`` and ``song_id``."""
    parsed_df = _parse_csv_fields(lines, schemas.PLAYS)
    return parsed_df.filter(all_non_empty("user_id", "song_id")).drop(*lines.columns)


def find_rejected_play_lines(lines: DataFrame) -> DataFrame:
    """Return the non-blank clickstream lines that fail validation, each with a ``reason``."""
    parsed_df = _parse_csv_fields(lines.filter(trim("line") != ""), schemas.PLAYS)
    reason = when(col("user_id").isNull(), "missing_user_id").otherwise(
        "missing_song_id"
    )
    rejected_df = parsed_df.filter(~all_non_empty("user_id", "song_id"))
    return rejected_df.select(*lines.columns, reason.alias("reason"))


def ingest_play_files(
    spark: SparkSession, path: str, quarantine_path: str
) -> DataFrame:
    """Return the valid plays and write rejected lines to a new directory at ``quarantine_path``."""
    lines = read_lines(spark, path).drop("file_path")
    find_rejected_play_lines(lines).hint("rebalance").write.parquet(quarantine_path)
    return usable_plays(lines)


def parse_click_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into ``file_name, notify_id, user_id, click_date``, dropping all-null clicks."""
    parsed_df = _parse_csv_fields(lines, schemas.NOTIFICATION_CLICKS).drop(
        "file_path", "line"
    )
    return parsed_df.dropna(how="all", subset=["notify_id", "user_id", "click_date"])


@dataclass(frozen=True)
class RawFiles:
    """Readers for the four raw file inputs of a campaign."""

    spark: SparkSession
    plays_path: str
    song_metadata_path: str
    notification_artists_path: str
    notification_clicks_path: str
    multiline: bool = False

    def plays(self) -> DataFrame:
        return read_plays(self.spark, self.plays_path, self.multiline)

    def song_metadata(self) -> DataFrame:
        return read_song_metadata(self.spark, self.song_metadata_path)

    def notification_artists(self) -> DataFrame:
        return read_notification_artists(
            self.spark, self.notification_artists_path, self.multiline
        )

    def notification_clicks(self) -> DataFrame:
        return read_notification_clicks(
            self.spark, self.notification_clicks_path, self.multiline
        )
