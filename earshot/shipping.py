"""Distribute this package to Python workers on executors that do not have it installed."""

from io import BytesIO
from pathlib import Path
from threading import Lock
from zipfile import ZIP_DEFLATED, ZipFile

from pyspark.sql import SparkSession

from earshot.sources import filesystem
from earshot.sources.workspace import new_output_path

_PACKAGE_DIR = Path(__file__).parent

_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and ship it to current and future executors, once per application."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        buffer = BytesIO()
        with ZipFile(buffer, "w", ZIP_DEFLATED, strict_timestamps=False) as archive:
            for source_file in sorted(_PACKAGE_DIR.rglob("*.py")):
                archive.write(source_file, source_file.relative_to(_PACKAGE_DIR.parent))
        zip_path = f"{new_output_path(spark, 'package')}.zip"
        filesystem.write_atomically(spark, zip_path, buffer.getvalue())
        sc.addPyFile(zip_path)
        _shipped_app_ids.add(sc.applicationId)
