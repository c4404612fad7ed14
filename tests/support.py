"""Helpers for comparing results and writing small test datasets."""

import csv
import math
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from earshot.learning.settings import ModelSettings


def _string_schema(*names: str) -> pa.Schema:
    return pa.schema([(name, pa.string()) for name in names])


SCHEMAS = {
    "plays": _string_schema("user_id", "play_ts", "song_id", "play_date"),
    "song_metadata": _string_schema("line"),
    "notification_artists": _string_schema("notify_id", "artist_id"),
    "notification_clicks": _string_schema("notify_id", "user_id", "click_date"),
    "listener_segments": pa.schema({"user_id": pa.string(), "segment_id": pa.int64()}),
    "play_feed": _string_schema("file_name", "line"),
    "click_feed": _string_schema("file_name", "line"),
    "song_releases": pa.schema(
        {
            "song_id": pa.string(),
            "artist_ids": pa.list_(pa.string()),
            "announced_at": pa.timestamp("us", "UTC"),
        }
    ),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}


def sample_folder(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_input_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from rows using the named input table's schema."""
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write all input tables as Parquet, leaving unspecified tables empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_input_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_in_three_batches(
    folder: Path, tables: dict[str, list], incremental_table: str
) -> Iterator[str]:
    """Write all tables, one in three batches, yielding after each. Feed files never span batches."""
    for name in SCHEMAS.keys() - {incremental_table}:
        pq.write_table(
            make_input_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    (folder / f"{incremental_table}.parquet").mkdir()
    rows = tables[incremental_table]
    batches = [rows[start::3] for start in range(3)]
    if incremental_table.endswith("_feed"):
        file_names = sorted({name for name, _ in rows})
        batches = [
            [row for row in rows if row[0] in file_names[start::3]]
            for start in range(3)
        ]
    for i, batch in enumerate(batches):
        pq.write_table(
            make_input_table(incremental_table, batch),
            folder / f"{incremental_table}.parquet" / f"part{i}",
        )
        yield str(folder)


def connect_duckdb(folder: str, **overrides: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB with a view per table. ``overrides`` replace or add tables."""
    connection = duckdb.connect()
    for name in SCHEMAS.keys() - overrides.keys():
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    for name, table in overrides.items():
        connection.register(name, table)
    return connection


def _sort_key(value):
    if isinstance(value, list | tuple):
        return (1, [_sort_key(element) for element in value])
    if isinstance(value, float):
        return (1, float(f"{value:.6g}"))
    return (0, 0) if value is None else (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(actual: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match, including duplicates, in any order and within float tolerance."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    for left, right in zip(actual_rows, expected_rows):
        assert _values_match(left, right), f"got {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    result_df: DataFrame, sql: str, folder: str, **overrides: pa.Table
) -> None:
    """Assert that columns and rows match the result of running ``sql`` on the tables in ``folder``."""
    with connect_duckdb(folder, **overrides) as connection:
        expected = connection.sql(sql)
        assert result_df.columns == expected.columns
        assert_rows(result_df, expected.fetchall())


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]):
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def read_csv_rows(folder: Path) -> list[dict]:
    """Read the rows of all CSV files under ``folder`` without Spark."""
    parts = (part.read_text("utf-8").splitlines() for part in folder.rglob("*.csv"))
    return [row for lines in parts for row in csv.DictReader(lines)]


def fetch_sql_rows(folder: str, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB on the tables in ``folder`` and return all rows."""
    with connect_duckdb(folder) as connection:
        return connection.sql(sql).fetchall()


def vectors_by_id(rows: Iterable[tuple]) -> dict[str, np.ndarray]:
    """Convert ``(id, vector)`` rows to a dictionary of NumPy arrays."""
    return {key: np.array(vector, float) for key, vector in rows}


def ratings_by_user(counts: Iterable[tuple]) -> dict[str, dict[str, int]]:
    """Convert ``(user_id, song_id, frequency)`` rows to ``{user_id: {song_id: frequency}}``."""
    ratings = {}
    for user, song, frequency in counts:
        ratings.setdefault(user, {})[song] = frequency
    return ratings


def solve_user_factors(
    ratings: dict, song_factors: dict, model_settings: ModelSettings
) -> dict[str, np.ndarray]:
    """Solve least-squares user factors given song factors, skipping users with no known songs."""
    all_factors = np.array(list(song_factors.values()))
    user_factors = {}
    for user, user_ratings in ratings.items():
        if known_songs := [song for song in user_ratings if song in song_factors]:
            factors = np.array([song_factors[s] for s in known_songs])
            counts = np.array([user_ratings[s] for s in known_songs])
            ridge = (
                model_settings.regularisation
                * len(known_songs)
                * np.eye(model_settings.rank)
            )
            if model_settings.implicit:
                gram = all_factors.T @ all_factors + factors.T * counts @ factors
                target = counts + 1
            else:
                gram, target = factors.T @ factors, counts
            user_factors[user] = np.linalg.solve(gram + ridge, factors.T @ target)
    return user_factors
