"""Working space on shared storage, under the folder named by ``spark.checkpoint.dir``."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from earshot.sources.filesystem import OwnedFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_scoped_folders: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "short_lived", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    If none is configured, create one under the warehouse directory, which executors can also
    access. The new directory is deleted on application exit.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    folder = OwnedFolder(
        spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints-"
    )
    sc.setCheckpointDir(folder.path)
    folder.remove_at_exit()
    return sc.getCheckpointDir()


def new_output_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint root, for jobs with no explicit output path."""
    return f"{get_checkpoint_root(spark)}/earshot/{prefix}-{uuid4().hex}"


def _write(
    rows: DataFrame, scope: list[OwnedFolder] | None
) -> tuple[DataFrame, OwnedFolder]:
    spark = rows.sparkSession
    folder = OwnedFolder(spark, f"{get_checkpoint_root(spark)}/earshot/scratch-")
    rows.write.parquet(folder.path)
    if scope is None:
        folder.remove_at_exit()
    else:
        scope.append(folder)
    return spark.read.schema(rows.schema).parquet(folder.path), folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table under the checkpoint root and read it back.

    The table survives executor loss, truncates the lineage and gives the planner its actual size.
    It is deleted when the enclosing ``scratch_scope`` exits, or otherwise on application exit.
    """
    return _write(rows, _scoped_folders.get())[0]


class IterationCheckpoint:
    """A checkpoint that is rewritten on each iteration, retaining only the latest version.

    That version has the same lifetime as a table materialized in the scope where the
    ``IterationCheckpoint`` was created.
    """

    def __init__(self):
        self._scope = _scoped_folders.get()
        self._folder: OwnedFolder | None = None

    def rewrite(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may read the previous version, then delete that version."""
        previous_folder = self._folder
        materialized_df, self._folder = _write(rows, self._scope)
        if previous_folder:
            previous_folder.remove()
        return materialized_df


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized in the block on exit, so they do not accumulate in long runs."""
    folders: list[OwnedFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each query in the block, without waiting for GC."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def materialized(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a step, whose first argument is a DataFrame, to materialize its result.

    Intermediate tables and shuffle files are cleaned up, so the peak disk usage of a pipeline is
    that of its largest step rather than the sum of all steps.
    """

    @wraps(step)
    def wrapper(rows: DataFrame, *args, **kwargs) -> DataFrame:
        outer_scope = _scoped_folders.get()
        with scratch_scope(), releasing_shuffles(rows.sparkSession):
            return _write(step(rows, *args, **kwargs), outer_scope)[0]

    return wrapper
