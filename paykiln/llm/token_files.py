"""Binary token id files with random access for training data loaders.

A *token store* is a directory with ``tokens/*.tok`` and a Parquet table ``manifest``, which lists
each file with its ``start`` offset in the store's global token stream. Each file contains:

* chunks of ``chunk_ids`` ids (the last may be shorter), stored as zstandard-compressed planes;
* an index: a single-row Arrow stream with the size of every plane of every chunk and the id and
  length of every document;
* a trailer: the index size as a little-endian 64-bit integer, followed by ``MAGIC``.

Each task attempt writes to unique file names, and Spark commits the manifest last. A lost executor
can therefore leave orphan files, but the manifest never references them.
"""

import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from paykiln.llm.arrays import (
    rebatch_by_bytes,
    flatten_lists,
    list_array,
    lengths_to_offsets,
    run_starts,
)
from paykiln.llm.columns import sanitized_text
from paykiln.llm.planes import BIT_PLANES, BYTE_PLANES, compress_planes, expand_planes
from paykiln.llm.vocabulary import WordTable, cut_into_words, broadcast_vocabulary
from paykiln.storage.folders import Folder

MAGIC = b"PKTOKEN1"
_TRAILER_FORMAT = "<Q8s"

# Approximate number of token ids a read task decompresses per batch.
_READ_BATCH_TOKENS = 2**20

_FILES_SCHEMA = (
    "sequence bigint, file string, n_docs bigint, n_ids bigint, n_bytes bigint"
)
_DOCUMENTS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"


@dataclass(frozen=True)
class TokenLayout:
    """Token file layout. Files roll over after the batch that reaches ``file_ids`` or ``file_docs``."""

    end_id: int = 0
    plane_bits: int = BYTE_PLANES
    chunk_ids: int = 2**17
    file_ids: int = 2**27
    file_docs: int = 2**20

    def __post_init__(self) -> None:
        if self.plane_bits not in (BIT_PLANES, BYTE_PLANES):
            raise ValueError("a plane is one bit or one byte wide")


class _FileWriter:
    """Appends documents to one file, buffering less than one chunk of ids between calls."""

    def __init__(self, sink: pa.NativeFile, layout: TokenLayout) -> None:
        self._sink, self._layout = sink, layout
        self._pending = np.zeros(0, np.uint32)
        self._plane_sizes = []
        self._doc_ids = []
        self._lengths = []
        self.n_docs = self.n_ids = 0

    def add(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        self._doc_ids.append(doc_ids)
        self._lengths.append(lengths)
        self.n_docs += len(doc_ids)
        self.n_ids += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._layout.chunk_ids:
            self._write_chunk()

    def _write_chunk(self) -> None:
        chunk, self._pending = np.split(self._pending, [self._layout.chunk_ids])
        frames = compress_planes(chunk, self._layout.plane_bits)
        self._sink.write(b"".join(frames))
        self._plane_sizes.append([len(frame) for frame in frames])

    def finish(self) -> None:
        if len(self._pending):
            self._write_chunk()
        single_row_offsets = np.array([0, self.n_docs])
        index = pa.record_batch(
            {
                "plane_bits": [self._layout.plane_bits],
                "chunk_ids": [self._layout.chunk_ids],
                "plane_sizes": [self._plane_sizes],
                "doc_ids": list_array(
                    pa.concat_arrays(self._doc_ids), single_row_offsets
                ),
                "lengths": list_array(
                    np.concatenate(self._lengths), single_row_offsets
                ),
            }
        )
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, index.schema, options=options) as writer:
            writer.write_batch(index)
        serialized_index = buffer.getvalue()
        self._sink.write(serialized_index)
        self._sink.write(struct.pack(_TRAILER_FORMAT, serialized_index.size, MAGIC))


class TokenFile:
    """Reader for one token file. ``offsets`` gives the starting token offset of each of ``doc_ids``."""

    def __init__(self, source: pa.NativeFile) -> None:
        self._source = source
        index_end = source.size() - struct.calcsize(_TRAILER_FORMAT)
        index_size, magic = struct.unpack(
            _TRAILER_FORMAT, source.read_at(source.size() - index_end, index_end)
        )
        if magic != MAGIC:
            raise ValueError("not a whole token file")
        index = pa.ipc.open_stream(
            source.read_at(index_size, index_end - index_size)
        ).read_next_batch()
        self._plane_bits = index["plane_bits"][0].as_py()
        self._chunk_ids = index["chunk_ids"][0].as_py()
        plane_sizes, self._first_plane = flatten_lists(index["plane_sizes"].flatten())
        self._plane_offsets = lengths_to_offsets(plane_sizes.to_numpy())
        self.doc_ids = index["doc_ids"].flatten()
        self.offsets = lengths_to_offsets(index["lengths"].flatten().to_numpy())

    def _chunk(self, chunk_index: int) -> np.ndarray:
        start_plane, stop_plane = self._first_plane[chunk_index : chunk_index + 2]
        byte_offsets = self._plane_offsets[start_plane : stop_plane + 1]
        data = self._source.read_at(
            int(byte_offsets[-1] - byte_offsets[0]), int(byte_offsets[0])
        )
        frames = [
            data[start:stop] for start, stop in pairwise(byte_offsets - byte_offsets[0])
        ]
        return expand_planes(frames, self._plane_bits)[: self._chunk_ids]

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in ``[start, stop)``, decompressing only the overlapping chunks."""
        if not 0 <= start < stop <= self.offsets[-1]:
            raise IndexError(f"the file has no ids {start} to {stop}")
        first_chunk, offset_in_chunk = divmod(start, self._chunk_ids)
        chunks = [
            self._chunk(i) for i in range(first_chunk, -(-stop // self._chunk_ids))
        ]
        return np.concatenate(chunks)[offset_in_chunk : offset_in_chunk + stop - start]


def _encode_batches(
    vocabulary: Broadcast, end_id: int, stream: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    token_cache = WordTable(vocabulary.value.ids)
    for batch in rebatch_by_bytes(stream):
        words, word_offsets = cut_into_words(batch["text"])
        token_ids, token_offsets = flatten_lists(token_cache.look_up(words))
        doc_offsets = token_offsets[word_offsets]
        ids_with_eos = np.insert(
            token_ids.to_numpy().view(np.uint32), doc_offsets[1:], end_id
        )
        # Copy the document ids: they outlive the batch and must not share its buffer.
        yield pa.concat_arrays([batch["doc_id"]]), np.diff(
            doc_offsets
        ) + 1, ids_with_eos


def _write_files(
    vocabulary: Broadcast,
    uri: str,
    layout: TokenLayout,
    stream: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(uri)
    filesystem.create_dir(f"{root}/tokens")
    batches = _encode_batches(vocabulary, layout.end_id, stream)
    for sequence, first_batch in enumerate(batches):
        relative_path = f"tokens/{uuid4().hex}.tok"
        with filesystem.open_output_stream(f"{root}/{relative_path}") as sink:
            writer = _FileWriter(sink, layout)
            for batch in chain([first_batch], batches):
                writer.add(*batch)
                if writer.n_ids >= layout.file_ids or writer.n_docs >= layout.file_docs:
                    break
            writer.finish()
            file_stats = {
                "n_docs": writer.n_docs,
                "n_ids": writer.n_ids,
                "n_bytes": sink.tell(),
            }
        yield pa.RecordBatch.from_pylist(
            [{"sequence": sequence, "file": relative_path, **file_stats}]
        )


def write_tokens(
    docs: DataFrame, tokenizer_path: str, root: str, layout: TokenLayout = TokenLayout()
) -> None:
    """Tokenize each text, append the EOS id ``layout.end_id`` and write a store in ``doc_id`` order.

    ``root`` must be accessible to every executor and must not already contain a store. Texts are
    shuffled once to range-partition them by ``doc_id``; only one row per file is moved to a single
    partition to compute the start offsets.

    A null or empty text is written as just the EOS id, and a long text spans multiple chunks. Null
    document ids sort first, and rows with duplicate ids are all written, ordered by text. Other
    columns are ignored, and empty input produces a store with no token files.
    """
    vocabulary = broadcast_vocabulary(
        docs.sparkSession, tokenizer_path, byte_level=True
    )
    folder = Folder(docs.sparkSession, root)
    file_stats = (
        docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            partial(_write_files, vocabulary, folder.uri(), layout), _FILES_SCHEMA
        )
        .withColumn("range", spark_partition_id())
    )
    start_offset = F.sum("n_ids").over(Window.orderBy("range", "sequence")) - col(
        "n_ids"
    )
    manifest = file_stats.select(
        "file", start_offset.alias("start"), "n_docs", "n_ids", "n_bytes"
    )
    manifest.write.parquet(folder.locate("manifest"))


def _read_document_batches(
    file: TokenFile, start_offset: int, with_ids: bool
) -> Iterator[pa.RecordBatch]:
    batch_starts = np.flatnonzero(run_starts(file.offsets[:-1] // _READ_BATCH_TOKENS))
    for start_doc, stop_doc in pairwise([*batch_starts, len(file.doc_ids)]):
        offsets = file.offsets[start_doc : stop_doc + 1]
        token_ids, local_offsets = (
            file.read(offsets[0], offsets[-1]).astype("<u4"),
            offsets - offsets[0],
        )
        columns = {
            "doc_id": file.doc_ids[start_doc:stop_doc],
            "start": start_offset + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids_crc32": [
                zlib.crc32(token_ids[start:stop])
                for start, stop in pairwise(local_offsets)
            ],
        }
        if with_ids:
            columns["ids"] = list_array(token_ids.astype(np.int32), local_offsets)
        yield pa.record_batch(columns)


def _read_files(
    uri: str, with_ids: bool, stream: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = FileSystem.from_uri(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in stream):
        with filesystem.open_input_file(f"{root}/{entry['file']}") as source:
            yield from _read_document_batches(
                TokenFile(source), entry["start"], with_ids
            )


def read_tokens(spark: SparkSession, root: str, with_ids: bool = True) -> DataFrame:
    """Read and decompress every document in a token store, using as many tasks as files.

    ``start`` is the document's global token offset, ``n_tokens`` includes the EOS id, and
    ``ids_crc32`` is the checksum of its ids as little-endian 32-bit integers. Set ``with_ids=False``
    to omit the ``ids`` column, which is not needed to audit a store.
    """
    folder = Folder(spark, root)
    manifest = spark.read.parquet(folder.locate("manifest")).select("file", "start")
    schema = f"{_DOCUMENTS_SCHEMA}, ids array<int>" if with_ids else _DOCUMENTS_SCHEMA
    repartitioned = manifest.repartition(max(manifest.count(), 1))
    return repartitioned.mapInArrow(
        partial(_read_files, folder.uri(), with_ids), schema
    )
