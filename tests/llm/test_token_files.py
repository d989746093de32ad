"""Token files: exact round trips, reading single documents, and damage that is noticed."""

from __future__ import annotations

import io

import pyarrow as pa
import pytest

from querylens.llm.subwords import encode_texts
from querylens.llm.tables import tokenizer_file
from querylens.llm.token_files import FileReader, FileWriter, read_files, write_documents


class Counted(io.BytesIO):
    """A file in memory that counts the bytes read from it."""

    taken = 0

    def size(self):
        return len(self.getvalue())

    def read(self, n=-1):
        data = super().read(n)
        self.taken += len(data)
        return data


class Sink(io.BytesIO):
    def close(self):
        self.content = self.getvalue()


def written(documents, frame_bytes=4000):
    sink = Sink()
    writer = FileWriter(sink, frame_bytes)
    for i, ids in enumerate(documents):
        writer.add(i, ids)
    writer.close()
    return sink.content


def test_documents_come_back_in_order(spark, docs, rows, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    folder = f"file://{scratch}/ids"
    write_documents(docs, folder, path, end_id=0, frame_bytes=5000, file_bytes=20_000)
    found = sorted(read_files(spark, folder).collect())
    expected, start = [], 0
    ordered = sorted(rows, key=lambda r: r[0])
    for (doc_id, *_), ids in zip(ordered, encode_texts(pa.array([r[1] for r in ordered]), path)):
        expected.append((doc_id, start, len(ids) // 4 + 1, ids + bytes(4)))
        start += len(ids) // 4 + 1
    assert [(r.doc_id, r.start, r.n_tokens, bytes(r.ids)) for r in found] == expected
    assert spark.read.parquet(f"{folder}/manifest").count() > 3


def test_reading_one_document_leaves_the_rest_packed():
    documents = [bytes(pa.array(range(i, i + 500), pa.uint32()).buffers()[1])[:2000] for i in range(0, 200_000, 1000)] + [b""]
    source = Counted(written(documents))
    reader = FileReader(source)
    before = source.taken
    assert list(reader.documents([120, 121, 200])) == [(120, documents[120]), (121, documents[121]), (200, b"")]
    assert source.taken - before < source.size() / 20
    assert [ids for _, ids in reader.documents()] == documents


def test_damage_is_noticed():
    content = bytearray(written([bytes(range(256)) * 8] * 3))
    reader = FileReader(Counted(bytes(content)))
    reader.entries[0] = (*reader.entries[0][:2], reader.entries[0][2] ^ 1)
    with pytest.raises(ValueError, match="damaged"):
        list(reader.documents())
    with pytest.raises(ValueError, match="not a seekable"):
        FileReader(Counted(bytes(content[:-1]) + b"\0"))


def test_rows_with_nulls_and_no_rows(spark, null_docs, no_docs, scratch):
    path = tokenizer_file("byte_bpe_50k.json")
    write_documents(null_docs, f"file://{scratch}/a", path, end_id=0)
    assert sorted((r.doc_id is None, r.n_tokens) for r in read_files(spark, f"file://{scratch}/a").collect()) == [(False, 1), (False, 7), (True, 1), (True, 1)]
    write_documents(no_docs, f"file://{scratch}/b", path, end_id=0)
    assert read_files(spark, f"file://{scratch}/b").count() == 0
