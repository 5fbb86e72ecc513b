"""Binary file format for token ids, which a trainer can memory-map or read by document.

    ids          all documents concatenated, as little-endian unsigned integers of 2 or 4 bytes
    boundaries   Elias-Fano: the start offset of each document, and the end offset of the last
    doc ids      Elias-Fano: each ``doc_id`` minus the first. Documents with a null id come first
    footer       see ``_FOOTER``

Supports any file system that PyArrow can open by URI.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from panelcast.llm.elias_fano import EliasFano
from panelcast.llm.ragged import lengths_to_offsets

_MAGIC = b"PCTOKEN1"

# Byte sizes of the ids, boundaries and doc ids sections; first doc_id; bytes per id; magic bytes.
_FOOTER = struct.Struct("<QIIqB8s")

EncodedDocuments = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_file(
    uri: str, batches: Iterable[EncodedDocuments]
) -> tuple[pa.Array, int]:
    """Write batches of ``(doc_ids, ids, offsets)``; return all ``doc_ids`` and the token count.

    Requires at least one batch, with documents sorted by ascending id, nulls first.
    """
    file_system, path = FileSystem.from_uri(uri)
    doc_ids, lengths = [], []
    with file_system.open_output_stream(path, compression=None) as out:
        for batch_doc_ids, ids, offsets in batches:
            out.write(ids.view(np.uint8))
            doc_ids.append(pa.concat_arrays([batch_doc_ids]))
            lengths.append(np.diff(offsets))
        doc_ids, offsets = pa.concat_arrays(doc_ids), lengths_to_offsets(
            np.concatenate(lengths)
        )
        non_null_ids = doc_ids.drop_null().to_numpy()
        first_doc_id = int(non_null_ids[0]) if len(non_null_ids) else 0
        boundaries = EliasFano.encode(offsets).to_bytes()
        doc_id_index = EliasFano.encode(
            (non_null_ids - first_doc_id).view(np.uint64)
        ).to_bytes()
        footer = _FOOTER.pack(
            out.tell(),
            len(boundaries),
            len(doc_id_index),
            first_doc_id,
            ids.itemsize,
            _MAGIC,
        )
        out.write(boundaries + doc_id_index + footer)
    return doc_ids, int(offsets[-1])


class TokenFile:
    """Reader for a token file. Documents are numbered from 0, and only the index is in memory."""

    def __init__(self, uri: str):
        file_system, path = FileSystem.from_uri(uri)
        self._file = file_system.open_input_file(path)
        footer = self._file.read_at(
            _FOOTER.size, max(self._file.size() - _FOOTER.size, 0)
        )
        if len(footer) < _FOOTER.size or not footer.endswith(_MAGIC):
            self._file.close()
            raise ValueError(f"{uri} is not a complete token file")
        id_bytes, boundary_bytes, doc_id_bytes, self._first_id, itemsize, _ = (
            _FOOTER.unpack(footer)
        )
        index = self._file.read_at(boundary_bytes + doc_id_bytes, id_bytes)
        self._boundaries = EliasFano.from_bytes(index[:boundary_bytes])
        self._names = EliasFano.from_bytes(index[boundary_bytes:])
        self._id_type = np.dtype(f"<u{itemsize}")

    def __enter__(self) -> TokenFile:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._file.close()

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, doc_index: int) -> np.ndarray:
        """Read the token ids of one document."""
        return self.ids(*self.offsets(doc_index, doc_index + 1))

    def offsets(self, start: int, stop: int) -> np.ndarray:
        """Return the start offsets of documents ``start..stop - 1``, plus the final end offset."""
        return self._boundaries.select(start, stop + 1).astype(np.int64)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids between two offsets."""
        itemsize = self._id_type.itemsize
        content = self._file.read_at(itemsize * (stop - start), itemsize * start)
        return np.frombuffer(content, self._id_type)

    def doc_ids(self, start: int, stop: int) -> pa.Array:
        """Return the ``doc_id`` of documents ``start..stop - 1``."""
        n_null_ids = len(self) - self._names.count
        relative_ids = self._names.select(
            max(start - n_null_ids, 0), max(stop - n_null_ids, 0)
        )
        non_null_ids = pa.array(relative_ids.view(np.int64) + self._first_id)
        return pa.concat_arrays(
            [pa.nulls(stop - start - len(non_null_ids), pa.int64()), non_null_ids]
        )
