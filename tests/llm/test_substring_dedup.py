"""Repeated passages against a plain scan over all windows."""

from __future__ import annotations

import plain
import pytest

from querylens.llm import substring_dedup


@pytest.mark.parametrize("length", [3, 20])
def test_repeats_match_plain_scan(docs, rows, length):
    expected = plain.without_repeats(rows, length)
    found = {r.doc_id: r for r in substring_dedup.find_repeats(docs, length).collect()}
    assert {i: (r.n_words, r.n_removed, plain.words(r.text)) for i, r in found.items()} == expected
    texts = {r[0]: r[1] for r in rows}
    assert all(r.text == texts[i] for i, r in found.items() if not r.n_removed)


def test_windows_that_share_sketch_cells_stay(docs, rows, monkeypatch):
    """With a sketch of 16 cells nearly every window is suspected; the exact pass must clear them."""
    monkeypatch.setattr(substring_dedup, "CELL_BITS", 4)
    monkeypatch.setattr(substring_dedup, "_CELL", substring_dedup.np.uint64(15))
    found = {r.doc_id: r.n_removed for r in substring_dedup.find_repeats(docs, 20).collect()}
    assert found == {i: x[1] for i, x in plain.without_repeats(rows, 20).items()}


def test_cut_texts_keep_their_columns(docs):
    left = substring_dedup.cut_repeats(docs)
    assert left.columns == docs.columns and left.dtypes == docs.dtypes
    assert left.where("n_chars != length(text)").count() == 0


def test_rows_with_nulls_and_no_rows(null_docs, no_docs):
    found = substring_dedup.find_repeats(null_docs, 2).collect()
    assert sorted((r.doc_id is None, r.n_words, r.n_removed) for r in found) == [(False, 0, 0), (False, 6, 0), (True, 0, 0), (True, 0, 0)]
    assert substring_dedup.find_repeats(no_docs).count() == 0
