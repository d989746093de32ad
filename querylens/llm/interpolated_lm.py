"""Scoring texts with an interpolated language model of word pairs.

The model's probability of a token mixes three estimates: how often it follows the
token before it, how often it occurs at all, and an equal share for every token,
known or not.  How much each counts depends on how often the token before was seen:
contexts fall into buckets by frequency, each with mixture weights of its own.  The
weights are learned by expectation-maximisation on deleted counts: every training
document is predicted from the counts of all others.

Counts are exact and cover all training documents.  Blocks of documents and slabs
of fingerprints exchange them in packed form (see ``querylens.llm.blocks``).  For
the weights, the deleted estimates are rounded to steps of a fifth of a decade and
counted, so what is fitted has a bounded size; scores use unrounded estimates.

Tokens are words, with A-Z in lower case, and one end per document, which is also
the context of a document's first token.  A null text has the end alone.  Without
training documents every token has the probability 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.llm.blocks import MESSAGE, block_words, expand, in_blocks, messages, received, slab_bounds, squeeze
from querylens.llm.tables import partitions, read_documents
from querylens.llm.words import mix

#: Steps per decade of rounded estimates, and their number; the last step stands for "never seen".
STEPS, LOWEST = 5, 60
#: Buckets of context frequency, by powers of two; bucket 0 has contexts never seen.
BUCKETS = 48
#: Rounds of expectation-maximisation.
ROUNDS = 60

#: Counted cells of a block or group of blocks, packed, and groups in which blocks' cells are added up first.
CELLS, CELL_GROUPS = "part int, cells binary, counts binary, distinct bigint", 64

_END = np.uint64(0x5EEDC0DE5EEDC0DF)
_PAIR = np.uint64(0xA24BAED4963EE407)


class _Tokens:
    """Tokens of a block's documents with their context, as distinct words and distinct pairs."""

    def __init__(self, table: pa.Table):
        words, first = block_words(table["text"], lower=True)
        n_words = np.diff(first)
        self.first = first + np.arange(len(first))  # an end follows each text
        tokens = np.full(self.first[-1], _END)
        tokens[np.arange(len(words)) + np.repeat(np.arange(len(n_words)), n_words)] = words
        before = np.r_[_END, tokens[:-1]][: len(tokens)]
        self.text = np.repeat(np.arange(len(n_words)), n_words + 1)
        self.words, self.word = np.unique(mix(tokens), return_inverse=True)
        self.pairs, self.pair = np.unique(mix(before * _PAIR + tokens), return_inverse=True)
        self.context = np.r_[0, self.word[:-1]][: len(tokens)]
        self.context[self.first[:-1]] = self.word[self.first[1:] - 1]  # the end stands before each text
        self.training = table["training"].to_numpy().astype(bool)

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sums of the tokens' values by text."""
        return np.diff(np.r_[0, np.cumsum(values)][self.first])


def _same_in_text(text: np.ndarray, kind: np.ndarray, kinds: int) -> np.ndarray:
    """For each token, how many tokens of its text are of the same kind."""
    _, inverse, counts = np.unique(text * kinds + kind, return_inverse=True, return_counts=True)
    return counts[inverse]


def _counts(tokens: _Tokens, replies: pa.Table) -> tuple[np.ndarray, np.ndarray, int, int]:
    """Training counts of a block's words and pairs, and of all tokens and distinct tokens."""
    answered = [parts for _, parts in received(replies, "slab")]
    word, pair = (np.concatenate([expand(parts[i], np.int64) for parts in answered]) for i in (0, 1))
    total, distinct = np.sum([np.frombuffer(parts[2], np.int64) for parts in answered], axis=0)
    return word, pair, int(total), int(distinct)


def _bucket(count: np.ndarray) -> np.ndarray:
    """Bucket of a context seen ``count`` times."""
    return np.minimum(np.frexp(count.astype(float))[1], BUCKETS - 1)


def _step(estimate: np.ndarray) -> np.ndarray:
    """Rounded logarithm of an estimate."""
    with np.errstate(divide="ignore"):
        return np.minimum(np.rint(-STEPS * np.log10(np.maximum(estimate, 0))), LOWEST).astype(np.int64)


def _counted(part: int, cells: np.ndarray, counts: np.ndarray, distinct: int) -> pa.Table:
    """Counted cells as one row."""
    columns = [pa.array([part], pa.int32()), pa.array([cells.tobytes()], pa.binary()), pa.array([counts.tobytes()], pa.binary()), pa.array([distinct], pa.int64())]
    return pa.table(columns, ["part", "cells", "counts", "distinct"])


def _all_cells(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The distinct cells of all rows and their sums."""
    cells, counts = (np.frombuffer(b"".join(table[c].to_pylist()), np.int64) for c in ("cells", "counts"))
    distinct, inverse = np.unique(cells, return_inverse=True)
    return distinct, np.bincount(inverse, counts, len(distinct)).astype(np.int64)


def fit_weights(cells: np.ndarray, counts: np.ndarray, equal_share: float) -> np.ndarray:
    """Mixture weights (pair, word, equal share) per bucket, from counted cells of rounded estimates."""
    levels = np.r_[10.0 ** (-np.arange(LOWEST) / STEPS), 0.0]
    bucket, pair, word = cells // (LOWEST + 1) ** 2, cells // (LOWEST + 1) % (LOWEST + 1), cells % (LOWEST + 1)
    estimates = np.column_stack([levels[pair], levels[word], np.full(len(cells), equal_share)])
    weights = np.tile([0.5, 0.4, 0.1], (BUCKETS, 1))
    weights[0] = [0, 0.8, 0.2]
    for _ in range(ROUNDS):
        share = weights[bucket] * estimates
        share *= (counts / share.sum(1))[:, None]
        total = np.column_stack([np.bincount(bucket, share[:, k], BUCKETS) for k in range(3)])
        seen = total.sum(1) > 0
        weights[seen] = (total[seen] + [0, 0, 1e-3]) / (total[seen].sum(1, keepdims=True) + 1e-3)
    return weights


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probabilities of the texts of ``docs`` under a model of those for which ``training`` is true.

    Returns ``doc_id, training, n_tokens, n_known, train_tokens, base_score,
    score``.  ``base_score`` is that of single tokens with one added to each count.
    """
    n = partitions(docs.sparkSession)
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    blocks = in_blocks(rows, n)

    def count(table: pa.Table) -> pa.Table:
        """To each slab: a block's distinct words and pairs there, with their counts in training documents."""
        tokens = _Tokens(table)
        learned = tokens.training[tokens.text]
        parts = [[] for _ in range(n)]
        for keys, kind in ((tokens.words, tokens.word), (tokens.pairs, tokens.pair)):
            counts, bounds = np.bincount(kind[learned], minlength=len(keys)), slab_bounds(keys, n)
            for slab, (a, b) in enumerate(zip(bounds, bounds[1:])):
                parts[slab] += [squeeze(keys[a:b], rising=True), squeeze(counts[a:b])]
        return messages([table["block"][0].as_py()] * n, list(range(n)), parts)

    def total(table: pa.Table) -> pa.Table:
        """Add up a slab's counts; to each block: the totals of what it sent, and the slab's sums."""
        sent, replies = received(table, "block"), []
        for i in (0, 2):
            keys = [expand(parts[i], np.uint64, rising=True) for _, parts in sent]
            distinct, inverse = np.unique(np.concatenate(keys), return_inverse=True)
            totals = np.zeros(len(distinct), np.int64)
            np.add.at(totals, inverse, np.concatenate([expand(parts[i + 1], np.int64) for _, parts in sent]))
            ends = np.cumsum([len(k) for k in keys])
            replies.append([squeeze(totals[inverse[end - len(k) : end]]) for k, end in zip(keys, ends)])
            if not i:
                sums = np.array([totals.sum(), np.count_nonzero(totals)], np.int64).tobytes()
        return messages([b for b, _ in sent], [table["slab"][0].as_py()] * len(sent), [[w, p, sums] for w, p in zip(*replies)])

    def delete(table: pa.Table, replies: pa.Table) -> pa.Table:
        """Predict each training token without its own document; count the rounded estimates."""
        if not len(table) or not len(table.filter(table["training"])):
            return _counted(0, np.zeros(0, np.int64), np.zeros(0, np.int64), 0).slice(0, 0)
        tokens = _Tokens(table)
        word, pair, total, distinct = _counts(tokens, replies)
        at = np.flatnonzero(tokens.training[tokens.text])
        text, kind, both, context = (x[at] for x in (tokens.text, tokens.word, tokens.pair, tokens.context))
        own = np.diff(tokens.first)[text]
        own_word = _same_in_text(text, kind, len(word))
        own_context = own_word[np.r_[0, np.arange(len(at) - 1)]]
        own_context[np.r_[True, text[1:] != text[:-1]]] = 1  # a document has one end
        seen = word[context] - own_context
        follows = (pair[both] - _same_in_text(text, both, len(pair))) / np.maximum(seen, 1)
        occurs = (word[kind] - own_word) / np.maximum(total - own, 1)
        cells, counts = np.unique((_bucket(seen) * (LOWEST + 1) + _step(follows)) * (LOWEST + 1) + _step(occurs), return_counts=True)
        return _counted(table["block"][0].as_py() % CELL_GROUPS, cells, counts, distinct)

    def add(table: pa.Table) -> pa.Table:
        return _counted(0, *_all_cells(table), table["distinct"][0].as_py())

    def fit(table: pa.Table) -> pa.Table:
        cells, counts = _all_cells(table)
        weights = fit_weights(cells, counts.astype(float), 1 / (table["distinct"][0].as_py() + 1))
        return pa.table({"weights": pa.array([weights.tobytes()], pa.binary())})

    def score(table: pa.Table, replies: pa.Table) -> pa.Table:
        tokens = _Tokens(table)
        word, pair, total, distinct = _counts(tokens, replies)
        n_tokens, count = np.diff(tokens.first), word[tokens.word]
        base = np.log10((count + 1) / (total + distinct + 1))
        packed = replies["weights"][0].as_py()
        if packed is None:  # nothing to learn from
            own = np.zeros(len(count))
        else:
            seen = word[tokens.context]
            weights = np.frombuffer(packed).reshape(BUCKETS, 3)[_bucket(seen)]
            own = np.log10(weights[:, 0] * pair[tokens.pair] / np.maximum(seen, 1) + weights[:, 1] * count / max(total, 1) + weights[:, 2] / (distinct + 1))
        columns = [table["doc_id"], table["training"], n_tokens, tokens.sum(count > 0), np.full(len(table), total), tokens.sum(base), tokens.sum(own)]
        return pa.table([c if isinstance(c, pa.ChunkedArray) else pa.array(c) for c in columns], ["doc_id", "training", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    answers = blocks.groupBy("block").applyInArrow(count, MESSAGE).groupBy("slab").applyInArrow(total, MESSAGE)
    deleted = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(delete, CELLS)
    weights = deleted.groupBy("part").applyInArrow(add, CELLS).groupBy("part").applyInArrow(fit, "weights binary")  # one row per group
    weighted = answers.join(F.broadcast(weights.agg(F.first("weights").alias("weights"))))
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, training boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    return blocks.groupBy("block").cogroup(weighted.groupBy("block")).applyInArrow(score, schema)


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; one in seven is held out from what the model learns."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    scored = score_texts(read_documents(spark, folder), ~held_out)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
