"""Hadoop FileSystem helpers and scratch storage shared by all executors.

Output is written to a unique path and published with a rename, so the file system must support
atomic renames, as Spark's streaming checkpoints also require. The only directories ever deleted
are those created by a ``Workspace``.
"""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def generate_unique_name(prefix: str) -> str:
    """Return a unique name made of ``prefix``, a UTC timestamp and a random suffix."""
    return f"{prefix}-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Location:
    """A path to a file or directory, which need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def with_suffix(self, suffix: str) -> Location:
        """Return the sibling path with ``suffix`` appended to this name."""
        return Location(self.spark, self.path.rstrip("/") + suffix)

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def children(self, prefix: str = "") -> list[Location]:
        """List entries starting with ``prefix``, sorted by name. Empty if the path is missing."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        names = sorted(status.getPath().getName() for status in statuses)
        return [self / name for name in names if name.startswith(prefix)]

    def matching(self, pattern: str) -> list[Location]:
        """List entries whose names match the glob ``pattern``, including hidden ones."""
        statuses = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return [self / status.getPath().getName() for status in statuses]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop_path.toString()

    def uri(self) -> str:
        """Return the percent-encoded absolute URI, including its scheme."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def fingerprint(self) -> str:
        """Return a string that changes when the contents are overwritten or appended to."""
        modified_at = self._file_system.getFileStatus(
            self._hadoop_path
        ).getModificationTime()
        return f"{self.uri()}|{modified_at}|{self.size()}"

    def move_to(self, target: Location) -> None:
        """Rename to ``target``, which must not exist."""
        if target.exists():
            raise FileExistsError(target.path)
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def read_bytes(self) -> bytes:
        if not self.exists():
            raise FileNotFoundError(self.path)
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        parent_dir = Location(self.spark, self._hadoop_path.getParent().toString())
        temp_file = parent_dir / generate_unique_name("_draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def write_json(self, value: Any) -> None:
        self.write_bytes(json.dumps(value).encode())

    @cached_property
    def _hadoop_path(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).makeQualified(
            path
        )

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


def get_shared_folder(spark: SparkSession) -> Location:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="panelcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return Location(spark, root) / f"panelcast-{sc.applicationId}"


def new_scratch_location(spark: SparkSession, purpose: str) -> Location:
    """Return a unique location in the shared directory."""
    return get_shared_folder(spark) / generate_unique_name(purpose)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a scratch table, which survives executor loss, and read it back."""
    return _write_and_read(rows, new_scratch_location(rows.sparkSession, purpose))


class Workspace:
    """Context manager for temporary scratch tables.

    Creates a uniquely named directory on entry and deletes it on exit.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._folder = new_scratch_location(spark, purpose)

    def __enter__(self) -> Workspace:
        self._folder.make_folder()
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._folder._file_system.delete(self._folder._hadoop_path, True)

    def save(
        self, rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Like ``materialize``, but the table is deleted when the workspace exits."""
        return _write_and_read(
            rows, self._folder / generate_unique_name(purpose), partition_by
        )


def _write_and_read(
    rows: DataFrame, location: Location, partition_by: Sequence[str] = ()
) -> DataFrame:
    rows.write.parquet(location.path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(location.path)
