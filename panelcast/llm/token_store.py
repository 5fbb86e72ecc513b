"""Store a corpus as binary files of token ids, in ``doc_id`` order.

A store is a folder with ``files``, in the ``token_file`` format, and a Parquet ``manifest`` that
lists them. Every task attempt writes to unique file names and only files in the manifest belong to
the store, so orphaned files from a lost executor are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from panelcast.llm.ragged import rebatch_by_size, to_binary_array, slice_by_size
from panelcast.llm.running_totals import with_prefix_sums
from panelcast.llm.shipping import ship_library
from panelcast.llm.token_file import EncodedDocuments, TokenFile, write_token_file
from panelcast.llm.tokenizing import Vocabulary
from panelcast.session import get_shuffle_partitions
from panelcast.sources.storage import Location, Workspace

_BATCH_BYTES = 4 << 20
_BATCH_TOKENS = 1 << 20
_BATCH_DOCUMENTS = 8192

_MANIFEST_SCHEMA = pa.schema(
    {"file": pa.string()}
    | dict.fromkeys(
        ["task", "part", "first_doc_id", "last_doc_id", "n_documents", "n_tokens"],
        pa.int64(),
    )
)
_DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, token_ids binary"


def write_token_store(
    docs: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    end_id: int,
    file_bytes: int = 256 << 20,
) -> None:
    """Tokenize each ``text`` in full, append ``end_id``, and write a new store at ``path``.

    Reads only ``doc_id`` and ``text``. Null text is treated as empty and stored as just ``end_id``.
    Every row is stored: null ids sort first, and a hash of the text breaks ties between duplicate
    ids. Empty input produces a store with no files. Files roll over at a document boundary soon
    after reaching ``file_bytes``.
    """
    store = Location(docs.sparkSession, path)
    if (store / "manifest").exists():
        raise FileExistsError(path)
    (store / "files").make_folder()
    write_partition = partial(
        _write_files,
        folder=(store / "files").uri(),
        vocabulary=vocabulary,
        end_id=end_id,
        file_bytes=file_bytes,
    )
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    tiebreaker = xxhash64("text")
    sorted_texts = texts.repartitionByRange("doc_id", tiebreaker).sortWithinPartitions(
        "doc_id", tiebreaker
    )
    with Workspace(docs.sparkSession, "token-store") as work:
        files = work.save(
            sorted_texts.mapInArrow(
                write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
            ),
            "files",
        )
        manifest = with_prefix_sums(
            files, work, [], ["task", "part"], start=col("n_tokens")
        )
        staging = store / f"_manifest-{uuid.uuid4().hex}"
        manifest.drop("task", "part").write.parquet(staging.path)
        staging.move_to(store / "manifest")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per stored document: ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's token offset in the corpus. ``token_ids`` holds little-endian
    unsigned 32-bit integers, including the end id.
    """
    ship_library(spark)
    store = Location(spark, path)
    manifest = spark.read.parquet((store / "manifest").path).select("file", "start")
    read_partition = partial(_read_files, folder=(store / "files").uri())
    partitioned = manifest.repartitionByRange(get_shuffle_partitions(spark), "start")
    return partitioned.mapInArrow(read_partition, _DOCUMENT_SCHEMA)


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Vocabulary,
    end_id: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    encoded_batches = (
        (batch["doc_id"], *vocabulary.encoder().encode(batch["text"], end_id))
        for batch in rebatch_by_size(batches, "text", min(_BATCH_BYTES, file_bytes))
    )
    partition_id = TaskContext.get().partitionId()
    for part, first_batch in enumerate(encoded_batches):
        file_name = f"{partition_id:06d}-{part:04d}-{uuid.uuid4().hex[:12]}.tokens"
        file_batches = _take_until_full(
            chain([first_batch], encoded_batches), file_bytes
        )
        doc_ids, n_tokens = write_token_file(f"{folder}/{file_name}", file_batches)
        manifest_row = (
            file_name,
            partition_id,
            part,
            doc_ids[0].as_py(),
            doc_ids[-1].as_py(),
            len(doc_ids),
            n_tokens,
        )
        yield pa.record_batch(
            [[value] for value in manifest_row], schema=_MANIFEST_SCHEMA
        )


def _take_until_full(
    batches: Iterator[EncodedDocuments], remaining_bytes: int
) -> Iterator[EncodedDocuments]:
    """Yield batches until their token ids and buffered index use up ``remaining_bytes``."""
    for doc_ids, ids, offsets in batches:
        yield doc_ids, ids, offsets
        remaining_bytes -= ids.nbytes + offsets.nbytes + doc_ids.nbytes
        if remaining_bytes <= 0:
            return


def _read_files(
    manifest: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    for manifest_row in chain.from_iterable(batch.to_pylist() for batch in manifest):
        with TokenFile(f"{folder}/{manifest_row['file']}") as file:
            for start in range(0, len(file), _BATCH_DOCUMENTS):
                stop = min(start + _BATCH_DOCUMENTS, len(file))
                yield from _read_documents(file, start, stop, manifest_row["start"])


def _read_documents(
    file: TokenFile, start: int, stop: int, base_offset: int
) -> Iterator[pa.RecordBatch]:
    doc_ids = file.doc_ids(start, stop)
    all_offsets = file.offsets(start, stop)
    for batch_slice in slice_by_size(np.diff(all_offsets), _BATCH_TOKENS):
        offsets = all_offsets[batch_slice.start : batch_slice.stop + 1]
        ids = file.ids(offsets[0], offsets[-1]).astype("<u4")
        yield pa.record_batch(
            {
                "doc_id": doc_ids[batch_slice],
                "start": base_offset + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_ids": to_binary_array(ids, offsets - offsets[0]).cast(
                    pa.binary()
                ),
            }
        )
