"""Read Parquet tables with an explicit schema and update them atomically.

A table at ``PATH`` has a work directory ``PATH.work``. A change is fully staged there and then
committed by a single rename: to ``next`` for a full overwrite, or to ``patch`` for a partition
overwrite. Readers see a committed change immediately, even if the writer crashes before the
remaining renames have applied it. Replaced data is archived in ``retired``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.sources.schemas import INPUT_TABLES
from panelcast.sources.storage import Location, generate_unique_name

_DROPPED_MARKER = "_dropped.json"


def read_table(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a Parquet table, with its columns in ``schema`` order."""
    table = Location(spark, path)
    if _pending_patch_path(table).exists():
        return _read_with_pending_patch(table, schema)
    return read_partitions(resolve_current_version(table), [], schema)


def read_partitions(
    root: Location, partitions: Sequence[str], schema: str | StructType
) -> DataFrame:
    """Read the given partition directories under ``root``, or all of ``root`` if none are given."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = root.spark.read.schema(struct_type)
    if partitions:
        reader = reader.option("basePath", root.path)
    df = reader.parquet(
        *([(root / partition).path for partition in partitions] or [root.path])
    )
    return df if df.columns == struct_type.names else df.select(struct_type.names)


def get_input_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name`` in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the input table ``name`` from ``data_dir``."""
    return read_partitions(
        Location(spark, get_input_path(data_dir, name)), [], INPUT_TABLES[name]
    )


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small local DataFrame, e.g. of model weights, that needs no Spark job to read."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def get_work_folder(table: Location) -> Location:
    """Return the table's work directory."""
    return table.with_suffix(".work")


def new_staging_location(table: Location) -> Location:
    """Return a unique staging location that is not visible to readers of ``table``."""
    return get_work_folder(table) / generate_unique_name("draft")


def resolve_current_version(table: Location) -> Location:
    """Return the location of a committed but unapplied overwrite, or else the table's own."""
    pending_table = _pending_table_path(table)
    return pending_table if pending_table.exists() else table


def archive_version(source: Location, table: Location) -> None:
    """Archive ``source``, which is ``table`` or part of it, so a newer version can replace it."""
    if source.exists():
        source.move_to(
            get_work_folder(table) / "retired" / generate_unique_name(source.name)
        )


def swap_in(staging_dir: Location, table: Location) -> None:
    """Atomically replace ``table`` with the fully written ``staging_dir``."""
    complete_pending_commit(table)
    staging_dir.move_to(_pending_table_path(table))
    complete_pending_commit(table)


def replace_partitions(
    staging_dir: Location, table: Location, drop: Sequence[str] = ()
) -> None:
    """Overwrite partitions of ``table`` from ``staging_dir`` and remove any others in ``drop``."""
    complete_pending_commit(table)
    staged_names = {entry.name for entry in staging_dir.children()}
    (staging_dir / _DROPPED_MARKER).write_json(sorted(set(drop) - staged_names))
    staging_dir.move_to(_pending_patch_path(table))
    complete_pending_commit(table)


def complete_pending_commit(table: Location) -> None:
    """Roll forward any change that was committed but not fully applied."""
    pending_table = _pending_table_path(table)
    patch = _pending_patch_path(table)
    if pending_table.exists():
        archive_version(table, table)
        pending_table.move_to(table)
    if patch.exists():
        for name in (patch / _DROPPED_MARKER).read_json():
            archive_version(table / name, table)
        for entry in patch.children():
            if entry.name != _DROPPED_MARKER:
                archive_version(table / entry.name, table)
                entry.move_to(table / entry.name)
        archive_version(patch, table)


def replace_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the data and schema of the table at ``path``, and return the written table.

    The old table stays readable until the new one is complete, so ``rows`` may be derived from it.
    """
    table = Location(rows.sparkSession, path)
    staging_dir = new_staging_location(table)
    rows.write.parquet(staging_dir.path)
    swap_in(staging_dir, table)
    return read_partitions(table, [], rows.schema)


def _pending_table_path(table: Location) -> Location:
    return get_work_folder(table) / "next"


def _pending_patch_path(table: Location) -> Location:
    return get_work_folder(table) / "patch"


def _read_with_pending_patch(table: Location, schema: str | StructType) -> DataFrame:
    """Union the pending patch's partitions with the table partitions it does not affect."""
    patch = _pending_patch_path(table)
    patch_partitions, table_partitions = (
        {entry.name for entry in root.children() if "=" in entry.name}
        for root in (patch, table)
    )
    table_partitions -= patch_partitions | set((patch / _DROPPED_MARKER).read_json())
    dfs = [read_partitions(patch, sorted(patch_partitions), schema)]
    dfs += (
        [read_partitions(table, sorted(table_partitions), schema)]
        if table_partitions
        else []
    )
    return reduce(DataFrame.union, dfs)
