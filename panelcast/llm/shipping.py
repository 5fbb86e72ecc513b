"""Set up the executors' Python workers: distribute the library and limit the Arrow batch size."""

from __future__ import annotations

import io
import zipfile
from importlib import resources

from pyspark.sql import SparkSession

from panelcast.sources.storage import new_scratch_location

_PACKAGE = __name__.partition(".")[0]
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Distribute the library's source to the executors, once per application.

    Importing the code instead of unpickling it lets workers reuse their caches across tasks.

    Each running task holds several off-heap copies of an Arrow batch, so batches are capped at 8 MB
    unless the session already configures a size. This does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "8m")
    sc = spark.sparkContext
    if sc.applicationId in _shipped_app_ids:
        return
    archive = new_scratch_location(spark, _PACKAGE).with_suffix(".zip")
    archive.write_bytes(_zip_source())
    sc.addPyFile(archive.uri())
    _shipped_app_ids.add(sc.applicationId)


def _zip_source() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        pending = [(_PACKAGE, resources.files(_PACKAGE))]
        while pending:
            path, entry = pending.pop()
            if entry.is_dir():
                pending += [
                    (f"{path}/{child.name}", child) for child in entry.iterdir()
                ]
            elif path.endswith(".py"):
                archive.writestr(path, entry.read_bytes())
    return buffer.getvalue()
