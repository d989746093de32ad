"""A quality classifier on statistics of documents.

Every text becomes a short row of statistics: how long it is, what its characters
and words are like, how much of it repeats.  Random Fourier features of those
rows approximate a Gaussian kernel, so a linear model on them can draw curved
borders.  The model is a ridge regression: each partition adds up its part of the
normal equations, the parts are summed, and only the sums reach the driver, whose
size does not depend on the data.  Isotonic regression on scores of documents
that the scoring model had not seen turns raw scores into probabilities.

A null text has the statistics of an empty one.  Documents without a label, or
with a null one, teach nothing but are scored.  Without any labels every score is
0.5.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from querylens.llm.tables import read_documents
from querylens.llm.words import passes, text_bytes, words_of
from querylens.sources.storage import reliable_checkpoint

#: Random Fourier features.
FEATURES = 256
#: Weight of the ridge penalty, in documents.
RIDGE = 1.0
#: Score from which a document counts as good.
ACCEPT = 0.3
#: Bins of raw scores that the calibration is fitted on.
BINS = 2000
#: Groups in which partitions' sums meet before the driver adds them up.
SUM_GROUPS = 16

_CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789", ".,;:", "!?", "#$%&*@^~", "|/\\<>{}[]=_+", "\"'()-", "\n"]
_CLASS = np.full(256, len(_CLASSES) + 1, np.uint8)
for _i, _characters in enumerate(_CLASSES):
    _CLASS[[ord(c) for c in _characters]] = _i
_CLASS[128:] = len(_CLASSES)


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive bounds."""
    return np.diff(np.r_[0.0, np.cumsum(values, dtype=np.float64)][first])


def text_statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of statistics per text ``data[offsets[i]:offsets[i + 1]]``."""
    words = words_of(data, offsets)
    n_bytes, n_words = np.diff(offsets), np.diff(words.first)
    per_byte, per_word = 1 / np.maximum(n_bytes, 1), 1 / np.maximum(n_words, 1)
    kinds = _CLASS[data]
    shares = [_per_text(kinds == k, offsets) * per_byte for k in range(len(_CLASSES) + 1)]
    lengths = (words.ends - words.starts).astype(float)
    mean = _per_text(lengths, words.first) * per_word
    spread = np.sqrt(np.maximum(_per_text(lengths**2, words.first) * per_word - mean**2, 0))
    text = np.repeat(np.arange(len(n_words)), n_words)
    order = np.lexsort((words.codes, text))
    same = np.r_[False, (words.codes[order][1:] == words.codes[order][:-1]) & (text[order][1:] == text[order][:-1])] if len(text) else np.zeros(0)
    repeated = _per_text(same, words.first) * per_word
    last = _CLASS[words.data[words.ends - 1]] if len(text) else np.zeros(0)
    alone = (lengths == 1) & (last > 2) & (last < len(_CLASSES))
    ends = [_per_text(x, words.first) * per_word for x in ((last == 4), (last == 5), alone)]
    return np.column_stack([np.log1p(n_words), mean, spread, repeated, *ends, *np.sqrt(shares)])


class Model(NamedTuple):
    """Standardisation, random directions and phases, ridge weights, and the calibration curve."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def features(self, statistics: np.ndarray) -> np.ndarray:
        x = (statistics - self.centre) / self.scale
        return np.column_stack([np.ones(len(x)), np.sqrt(2 / len(self.phases)) * np.cos(x @ self.directions + self.phases)])

    def score(self, statistics: np.ndarray) -> np.ndarray:
        return np.interp(self.features(statistics) @ self.weights, *self.curve)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, statistics`` of each row of ``docs``."""

    def measure(batches):
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            rows = [text_statistics(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in passes(offsets)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r for part in rows for r in part], pa.list_(pa.float64()))], ["doc_id", "statistics"])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(measure, f"doc_id {rows.schema[0].dataType.simpleString()}, statistics array<double>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _sums(rows: DataFrame, add, size: int) -> np.ndarray:
    """Add up ``add(statistics, label, fold)``, a vector of ``size`` numbers, over all rows."""

    def partial(batches):
        total = np.zeros(size)
        for batch in batches:
            if len(batch):
                total += add(_matrix(batch.column(0)), batch.column(1).to_numpy(), batch.column(2).to_numpy())
        yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["sums"])

    def merge(table: pa.Table) -> pa.Table:
        total = np.zeros(size)
        for chunk in table["sums"]:
            total += np.frombuffer(chunk.as_py())
        return pa.table({"sums": pa.array([total.tobytes()], pa.binary())})

    parts = rows.select("statistics", "label", "fold").mapInArrow(partial, "sums binary")
    merged = parts.withColumn("group", F.spark_partition_id() % SUM_GROUPS).groupBy("group").applyInArrow(merge, "sums binary")
    return sum((np.frombuffer(r.sums) for r in merged.collect()), np.zeros(size))  # SUM_GROUPS rows at most


def isotonic(positives: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rising sequence closest to ``positives / counts``, by pooling neighbours that fall."""
    blocks: list[list[float]] = []
    for p, n in zip(positives, counts):
        blocks.append([p, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            p2, n2, k2 = blocks.pop()
            blocks[-1] = [blocks[-1][0] + p2, blocks[-1][1] + n2, blocks[-1][2] + k2]
    return np.repeat([p / n for p, n, _ in blocks], [k for *_, k in blocks])


def fit_quality(labelled: DataFrame, seed: int = 7) -> Model:
    """Fit a model on ``statistics, label`` (0 or 1) and ``fold`` (0 or 1), for which calibration scores are crossed."""
    width = len(text_statistics(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0])
    moments = _sums(labelled, lambda x, y, fold: np.r_[len(x), x.sum(0), (x**2).sum(0)], 1 + 2 * width)
    n = max(moments[0], 1)
    centre = moments[1 : width + 1] / n
    scale = np.sqrt(np.maximum(moments[width + 1 :] / n - centre**2, 0))
    scale[scale < 1e-9] = 1
    random = np.random.default_rng(seed)
    directions = random.normal(size=(width, FEATURES)) / np.sqrt(2 * width)
    flat = Model(centre, scale, directions, random.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), (np.zeros(1), np.full(1, 0.5)))
    if not moments[0]:
        return flat
    side = FEATURES + 1

    def equations(x, y, fold):
        z = flat.features(x)
        return np.concatenate([np.r_[(z[fold == k].T @ z[fold == k]).ravel(), z[fold == k].T @ y[fold == k]] for k in (0, 1)])

    halves = _sums(labelled, equations, 2 * side * (side + 1)).reshape(2, -1)
    penalty = RIDGE * np.eye(side)
    penalty[0, 0] = 1e-6

    def solve(sums):
        return np.linalg.solve(sums[: side * side].reshape(side, side) + penalty, sums[side * side :])

    crossed = np.stack([solve(halves[1]), solve(halves[0])])  # fold 0 is scored by the model of fold 1
    edges = np.linspace(-0.5, 1.5, BINS + 1)

    def histogram(x, y, fold):
        raw = np.einsum("ij,ij->i", flat.features(x), crossed[fold])
        k = np.clip(np.searchsorted(edges, raw) - 1, 0, BINS - 1)
        return np.r_[np.bincount(k, y, BINS), np.bincount(k, minlength=BINS)]

    positives, counts = _sums(labelled, histogram, 2 * BINS).reshape(2, -1)
    seen = counts > 0
    curve = isotonic(positives[seen], counts[seen])
    return flat._replace(weights=solve(halves.sum(0)), curve=(((edges[1:] + edges[:-1]) / 2)[seen], curve))


def score_quality(statistics: DataFrame, model: Model) -> DataFrame:
    """``statistics`` with a column ``score``: the probability of label 1."""

    def score(batches):
        for batch in batches:
            values = model.score(_matrix(batch.column("statistics"))) if len(batch) else np.zeros(0)
            yield batch.drop_columns(["statistics"]).append_column("score", pa.array(np.clip(values, 0, 1)))

    kept = statistics.drop("statistics")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return statistics.select(*kept.columns, "statistics").mapInArrow(score, f"{columns}, score double")


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def learn_quality(statistics: DataFrame, labels: DataFrame) -> Model:
    """Fit a model on the ``statistics`` of documents that have a label, leaving out those held out."""
    known = labels.where("quality IN (0, 1)").select(F.col("doc_id").alias("_id"), F.col("quality").cast("double").alias("label"))
    fold = (F.crc32(F.concat(F.lit("fold "), F.col("doc_id").cast("string"))) % 2).cast("int").alias("fold")
    labelled = statistics.where(~held_out(F.col("doc_id"))).join(known, F.col("doc_id") == F.col("_id"))
    return fit_quality(reliable_checkpoint(labelled.select("statistics", "label", fold)))


def classify(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs``, learning from ``labels`` (``doc_id, quality``): ``doc_id, held_out, score, predicted``."""
    statistics = reliable_checkpoint(document_statistics(docs))
    scored = score_quality(statistics, learn_quality(statistics, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the classifier accepts, with all their columns.

    Texts are scored where they are read: a second look at them costs less than
    sending them to a join with their scores.
    """
    model = learn_quality(reliable_checkpoint(document_statistics(docs)), labels)

    @F.arrow_udf("boolean")
    def good(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        scores = [model.score(text_statistics(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])) for a, b in passes(offsets)]
        return pa.array(np.concatenate([np.zeros(0), *scores]) >= ACCEPT)

    return docs.where(good(F.col("text").cast("string")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``."""
    return classify(read_documents(spark, folder), read_labels(spark, folder))


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Labels of some documents: ``doc_id, quality, toxic``."""
    return spark.read.parquet(os.path.join(folder, "labels.parquet"))
