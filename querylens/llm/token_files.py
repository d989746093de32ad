"""Token ids in compressed files that can be read one document at a time.

A file is a row of independent zstandard frames of whole documents' ids
(little-endian unsigned 32-bit integers), one frame with the list of documents,
and a trailing seek table with each frame's sizes and checksum, as in the public
seekable format for zstandard.  A reader opens the end of the file, finds the
frames of the documents asked for, and decompresses only those.

``write_documents`` encodes documents, writes them in ascending order of their
id, and records the finished files in a manifest.  A task that is run again
writes new files; only those in the manifest count, so a lost executor leaves
no double or partial data in the result.  Null texts count as empty ones; a null
id sorts first; rows with the same id are all kept, side by side.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from querylens.llm.subwords import encode_texts
from querylens.llm.tables import partitions, read_documents, tokenizer_file
from querylens.sources.storage import scratch_path

#: Uncompressed bytes after which a frame is closed; a longer document has a frame to itself.
FRAME_BYTES = 1 << 18
#: Uncompressed bytes after which a task begins another file.
FILE_BYTES = 1 << 29

_SKIPPABLE, _SEEKABLE = 0x184D2A5E, 0x8F92EAB1
_ENTRY, _FOOTER = struct.Struct("<III"), struct.Struct("<IBI")
_CHECKSUMS = 0x80  # the descriptor's flag for checksums in the table


class FileWriter:
    """Writes one file; ``add`` documents in order, then ``close``."""

    def __init__(self, sink, frame_bytes: int = FRAME_BYTES):
        self.sink, self.frame_bytes = sink, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.frame, self.frame_size, self.entries = [], 0, []
        self.doc_ids, self.lengths = [], []

    def _put(self, data: bytes) -> None:
        packed = self.compressor.compress(data)
        self.sink.write(packed)
        self.entries.append((len(packed), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def _end_frame(self) -> None:
        if self.frame:
            self._put(b"".join(self.frame))
            self.frame, self.frame_size = [], 0

    def add(self, doc_id, ids: bytes) -> None:
        if self.frame_size + len(ids) > self.frame_bytes:
            self._end_frame()
        self.frame.append(ids)
        self.frame_size += len(ids)
        self.doc_ids.append(doc_id)
        self.lengths.append(len(ids) // 4)

    def close(self) -> None:
        self._end_frame()
        listing = pa.table({"doc_id": pa.array(self.doc_ids), "length": pa.array(self.lengths, pa.int64())})
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, listing.schema) as stream:
            stream.write_table(listing)
        self._put(buffer.getvalue().to_pybytes())
        table = b"".join(_ENTRY.pack(*e) for e in self.entries) + _FOOTER.pack(len(self.entries), _CHECKSUMS, _SEEKABLE)
        self.sink.write(struct.pack("<II", _SKIPPABLE, len(table)) + table)
        self.sink.close()


class FileReader:
    """Reads documents from one open file without decompressing the others."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        n, _, magic = _FOOTER.unpack(self._bytes(size - _FOOTER.size, _FOOTER.size))
        if magic != _SEEKABLE:
            raise ValueError("not a seekable token file")
        table = self._bytes(size - _FOOTER.size - n * _ENTRY.size, n * _ENTRY.size)
        self.entries = list(_ENTRY.iter_unpack(table))
        self.at = np.cumsum([0, *(e[0] for e in self.entries)])
        self.frame_starts = np.cumsum([0, *(e[1] for e in self.entries[:-1])])  # bytes of ids before each frame
        listing = pa.ipc.open_stream(self._frame(n - 1)).read_all()
        self.doc_ids = listing["doc_id"].to_pylist()
        self.ends = np.cumsum(listing["length"].to_numpy()) * 4

    def _bytes(self, at: int, size: int) -> bytes:
        self.source.seek(int(at))
        return self.source.read(int(size))

    def _frame(self, k: int) -> bytes:
        packed, size, checksum = self.entries[k]
        data = zstandard.ZstdDecompressor().decompress(self._bytes(self.at[k], packed), max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {k} is damaged")
        return data

    def documents(self, positions: Iterable[int] | None = None) -> Iterator[tuple[int, bytes]]:
        """``(position, ids)`` of the documents at ascending positions in the file, of all by default."""
        held, data = -1, b""
        for i in range(len(self.doc_ids)) if positions is None else positions:
            begin, end = int(self.ends[i - 1]) if i else 0, int(self.ends[i])
            if begin == end:
                yield i, b""
                continue
            k = int(np.searchsorted(self.frame_starts, begin, "right")) - 1
            if k != held:
                held, data = k, self._frame(k)
            shift = int(self.frame_starts[k])
            yield i, data[begin - shift : end - shift]


def write_documents(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text",
    frame_bytes: int = FRAME_BYTES, file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Encode ``docs`` and write them below ``folder``, a new one that all executors share; returns the manifest.

    Each document's ids are followed by ``end_id``.  Files follow one another in
    ascending order of ``part, file``; ``n_docs`` and ``n_ids`` say what each holds.
    """
    end = struct.pack("<I", end_id)

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part = TaskContext.get().partitionId()
        made, writer = [], None

        def closed():
            writer.close()
            made.append((part, len(made), name, len(writer.lengths), sum(writer.lengths)))

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), encode_texts(batch.column(1), tokenizer)):
                if writer is None:
                    name, written = f"{part:06d}-{len(made):04d}-{uuid.uuid4().hex}.ids.zst", 0
                    writer = FileWriter(store.open_output_stream(f"{root}/{name}", compression=None), frame_bytes)
                writer.add(doc_id, ids + end)
                written += len(ids) + 4
                if written >= file_bytes:
                    closed()
                    writer = None
        if writer is not None:
            closed()
        columns = zip(*made) if made else [[]] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()))], ["part", "file", "name", "n_docs", "n_ids"])

    spark = docs.sparkSession
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    ordered = rows.repartitionByRange(partitions(spark), "id").sortWithinPartitions("id")
    ordered.mapInArrow(write, "part int, file int, name string, n_docs bigint, n_ids bigint").write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_files(spark: SparkSession, folder: str, id_type: str = "bigint") -> DataFrame:
    """All documents of the manifest in ``folder``: ``doc_id, start, n_tokens, ids``.

    ``start`` counts the ids of all documents before this one.
    """
    manifest = spark.read.parquet(f"{folder}/manifest")
    before = Window.orderBy("part", "file").rowsBetween(Window.unboundedPreceding, -1)  # over files, not documents
    files = manifest.select("part", "name", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))

    def read(batches):
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                with store.open_input_file(f"{root}/{name}") as source:
                    reader = FileReader(source)
                    rows, size = [], 0
                    for i, ids in reader.documents():
                        rows.append((reader.doc_ids[i], start, len(ids) // 4, ids))
                        start, size = start + len(ids) // 4, size + len(ids)
                        if size > 1 << 24:
                            yield table(rows)
                            rows, size = [], 0
                    if rows:
                        yield table(rows)

    kinds = {"string": pa.string(), "int": pa.int32()}

    def table(rows):
        types = (kinds.get(id_type, pa.int64()), pa.int64(), pa.int64(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "start", "n_tokens", "ids"])

    spread = files.repartition(partitions(spark), "name")
    return spread.mapInArrow(read, f"doc_id {id_type}, start bigint, n_tokens bigint, ids binary")


def stored_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' ids to files, read the files back, and say where each document lies.

    One row per document: ``doc_id, start, n_tokens, ids_crc32``.
    """
    target = scratch_path(spark, "token-files")
    write_documents(read_documents(spark, folder), target, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return read_files(spark, target).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
