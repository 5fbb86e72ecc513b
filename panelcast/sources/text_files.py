"""Write each row of a DataFrame as a separate text file."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.sources.storage import Location


def write_files(df: DataFrame, folder: Location, path_fn: Callable[[dict], str]) -> int:
    """Write each row's ``content`` as UTF-8 to ``folder / path_fn(row)``; return the file count.

    Executors write each file to a hidden temporary path and rename it, so task retries are safe.
    """
    folder.make_folder()
    uri = folder.uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                path = f"{root}/{path_fn(row)}"
                parent = path.rpartition("/")[0]
                temp_path = f"{parent}/.{uuid.uuid4().hex}"
                file_system.create_dir(parent)
                with file_system.open_output_stream(temp_path) as file:
                    file.write(row["content"].encode())
                file_system.move(temp_path, path)
            yield pa.record_batch({"files": [batch.num_rows]})

    return (
        df.mapInArrow(write_partition, "files bigint").agg(F.sum("files")).first()[0]
        or 0
    )
