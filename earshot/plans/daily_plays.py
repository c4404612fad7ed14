"""Incremental ingestion of raw plays into a typed table partitioned by event date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    nullif,
    when,
)

from earshot.concurrency import map_concurrently
from earshot.functions.dates import calendar_day, epoch_instant, utc_day
from earshot.functions.text import all_non_empty
from earshot.plans.incremental import IncrementalJob, append_part
from earshot.sources import schemas
from earshot.sources.store import Transaction

_PLAYS_SCHEMA = "user_id string, song_id string, played_at timestamp, logged_day date, play_day date"


class DailyPlaysLoader(IncrementalJob):
    """Loads valid plays and quarantines invalid ones with a reason, so no rows are dropped.

    Late-arriving plays are written to the partition for their event date.
    """

    def add_table(self, plays: DataFrame) -> None:
        """Ingest unprocessed files from ``plays``, which must be read directly from storage."""
        plays_with_path = plays.withColumn("file_path", col("_metadata.file_path"))
        self.add_files(plays_with_path, lambda df: df.select(plays.columns))

    def apply(self, txn: Transaction, batch_df: DataFrame) -> None:
        played_at = epoch_instant("play_ts")
        quarantine_reason = (
            when(~all_non_empty("user_id"), "missing_user_id")
            .when(~all_non_empty("song_id"), "missing_song_id")
            .when(played_at.isNull(), "bad_timestamp")
        )
        valid_df = batch_df.filter(quarantine_reason.isNull()).select(
            "user_id",
            "song_id",
            played_at.alias("played_at"),
            calendar_day("play_date").alias("logged_day"),
            utc_day(played_at).alias("play_day"),
        )
        invalid_df = batch_df.withColumn("reason", quarantine_reason).filter(
            col("reason").isNotNull()
        )

        def write_part(table: str, df: DataFrame, partition_by: list[str]) -> None:
            append_part(txn, table, df, partition_by=partition_by)

        writes = [
            ("plays", valid_df, ["play_day"]),
            ("quarantine", invalid_df.hint("rebalance"), []),
        ]
        map_concurrently(self.store.spark, lambda args: write_part(*args), writes)

    def read(self) -> DataFrame:
        """Return the valid plays. Filtering on ``play_day`` enables partition pruning."""
        return self.store.latest().read("plays", _PLAYS_SCHEMA)

    def quarantine(self) -> DataFrame:
        """Return the quarantined rows in their raw form, with a ``reason`` column."""
        return self.store.latest().read("quarantine", f"{schemas.PLAYS}, reason string")

    def summary(self) -> DataFrame:
        """Count rows, users and late rows per day. Quarantined rows have a null ``play_day``."""
        all_plays = self.read().unionByName(self.quarantine(), allowMissingColumns=True)
        return all_plays.groupBy("play_day").agg(
            count("*").alias("row_count"),
            count_distinct(nullif("user_id", lit(""))).alias("user_count"),
            count_if(col("logged_day") > col("play_day")).alias("late_rows"),
        )
