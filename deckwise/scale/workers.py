"""Distribute this package to executors so that tasks can import it."""

import io
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from deckwise.scale.scratch import get_application_scratch_dir
from deckwise.sources.filesystem import resolve

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_application_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package source and distribute it to the executors, once per application.

    Skipped if the package was loaded from an archive, as ``--py-files`` has already distributed it.
    """
    app_id = spark.sparkContext.applicationId
    if app_id in _shipped_application_ids or not _PACKAGE_DIR.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    archive_uri = f"{get_application_scratch_dir(spark)}/{_PACKAGE_DIR.name}-source.zip"
    file_system, path = resolve(spark, archive_uri)
    stream = file_system.create(path)
    try:
        stream.write(zip_buffer.getvalue())
    finally:
        stream.close()
    spark.sparkContext.addPyFile(archive_uri)
    _shipped_application_ids.add(app_id)
