"""Reader and writer for the token shard file format. All integers are little-endian.

    file:      magic, u32 n, n * u32 (the token ids, most frequent first), then blocks
    block:     u32 documents, u64 tokens, u64 data bytes, then documents, control bytes, data bytes
    document:  i64 id, u8 (1 if the id is null), u32 tokens

The control and data bytes store the tokens' frequency ranks, encoded with Stream VByte. Each file
is self-contained and can be read block by block without Spark.
"""

from __future__ import annotations

import posixpath
import re
import struct
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from rowferry.errors import JobError
from rowferry.llm import stream_vbyte

_MAGIC = b"TOKSVB01"
_FILE_HEADER = struct.Struct("<8sI")
_BLOCK_HEADER = struct.Struct("<IQQ")
_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("id_is_null", "?"), ("tokens", "<u4")])


class TokenBlock(NamedTuple):
    """A batch of documents: their ids, token counts and concatenated token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    tokens: np.ndarray


def write_shard(
    path: str, ids_by_rank: np.ndarray, blocks: Iterable[TokenBlock]
) -> int:
    """Write blocks to a new shard file and return the number of tokens written."""
    ranks_by_id = np.zeros(int(ids_by_rank.max()) + 1, np.uint32)
    ranks_by_id[ids_by_rank] = np.arange(len(ids_by_rank))
    fs, fs_path = _resolve_filesystem(path)
    fs.create_dir(posixpath.dirname(fs_path))
    tokens_written = 0
    with fs.open_output_stream(fs_path) as stream:
        stream.write(_FILE_HEADER.pack(_MAGIC, len(ids_by_rank)))
        stream.write(ids_by_rank.astype("<u4").tobytes())
        for doc_ids, lengths, tokens in blocks:
            columns = [doc_ids.fill_null(0), doc_ids.is_null(), lengths]
            documents = np.rec.fromarrays(
                list(map(np.asarray, columns)), _DOCUMENT_DTYPE
            )
            control, data = stream_vbyte.encode(ranks_by_id.take(tokens))
            header = _BLOCK_HEADER.pack(len(documents), len(tokens), len(data))
            stream.writelines([header, documents.tobytes(), control, data])
            tokens_written += len(tokens)
    return tokens_written


def read_shard(path: str) -> Iterator[TokenBlock]:
    """Yield the blocks of the shard at an absolute path or URI, with 32-bit token ids."""
    fs, fs_path = _resolve_filesystem(path)
    with fs.open_input_file(fs_path) as stream:

        def read_exact(size: int) -> bytes:
            if size > stream.size() - stream.tell():
                raise JobError(f"The token shard {path} is cut short")
            return stream.read(size)

        magic, n_ranks = _FILE_HEADER.unpack(read_exact(_FILE_HEADER.size))
        if magic != _MAGIC:
            raise JobError(f"{path} is not a token shard")
        ids_by_rank = np.frombuffer(read_exact(4 * n_ranks), "<u4")
        while stream.tell() < stream.size():
            n_documents, n_tokens, n_bytes = _BLOCK_HEADER.unpack(
                read_exact(_BLOCK_HEADER.size)
            )
            documents = np.frombuffer(
                read_exact(n_documents * _DOCUMENT_DTYPE.itemsize), _DOCUMENT_DTYPE
            )
            control = read_exact(stream_vbyte.control_size(n_tokens))
            ranks = stream_vbyte.decode(control, read_exact(n_bytes), n_tokens)
            doc_ids = pa.array(
                documents["id"].copy(), mask=documents["id_is_null"].copy()
            )
            yield TokenBlock(
                doc_ids, documents["tokens"].astype(np.int64), ids_by_rank.take(ranks)
            )


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and a path within it."""
    if path.startswith("/"):
        return FileSystem.from_uri(path)
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", quote(path, safe=":/@")))
