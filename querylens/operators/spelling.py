"""Finding words one edit away, through an index of words with a character left out.

Two words differ by one edit exactly if one of them without some character equals the
other, or if both are equal once the character at the same place is left out.  Words
therefore meet in an index of such remainders, and nothing is compared pair by pair.
Each entry of the index only keeps its best word, since no other one can win there.

Words are known by their rank and remainders by two hashes, 128 bits in all, so long
words cost little room: a word of n characters makes about 2n rows of a few bytes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from querylens.operators.ranking import with_position
from querylens.sources.storage import reliable_checkpoint


def _entry(kind: str, place: Column, text: Column) -> Column:
    """An entry of the index: what sort of remainder, of which place, and the text as two hashes."""
    return F.struct(F.xxhash64(F.lit(kind), place, text).alias("a"), F.xxhash64(text, place, F.lit(kind)).alias("b"))


def _whole(word: Column, kind: str) -> Column:
    return F.array(_entry(kind, F.lit(0), word))


def _without_each(word: Column, kind: str, placed: bool = False) -> Column:
    """Entries of ``word`` without each of its characters; if ``placed`` they tell at which place it was."""
    rest = lambda i: F.concat(F.substr(word, F.lit(1), i - 1), F.substr(word, i + 1))
    return F.transform(F.sequence(F.lit(1), F.char_length(word)), lambda i: _entry(kind, i if placed else F.lit(0), rest(i)))


def corrections(counts: DataFrame, min_length: int = 4, times: int = 10) -> DataFrame:
    """For each keyword of ``counts`` (``cnt, keyword``) the one that was probably meant.

    That is a keyword one inserted, left out or replaced character away that occurs at
    least ``times`` as often; of several the most frequent, then the smallest.  Returns
    ``keyword, cnt, correction, correction_cnt``.  Keywords shorter than ``min_length``
    characters, and those without a correction, have no row.
    """
    ranked = reliable_checkpoint(with_position(counts.select("keyword", "cnt"), [F.desc("cnt"), F.col("keyword")], "place"))
    word = F.col("keyword")
    meant = ranked.where((F.col("cnt") >= times) & (F.char_length(word) >= min_length - 1))
    written = ranked.where(F.char_length(word) >= min_length)
    replaced = _without_each(word, "replaced", placed=True)
    index = F.concat(_whole(word, "shorter"), _without_each(word, "longer"), replaced)
    asked = F.concat(_without_each(word, "shorter"), _whole(word, "longer"), replaced)
    best = meant.select(F.explode(index).alias("entry"), F.struct("place", "cnt").alias("word")).groupBy("entry").agg(F.min("word").alias("best"))
    looked_up = written.select(F.explode(asked).alias("entry"), "place", "cnt")
    found = looked_up.join(best, "entry").where(F.col("best.cnt") >= times * F.col("cnt"))
    pairs = found.groupBy("place").agg(F.min("best.place").alias("_meant"))
    named = ranked.select(F.col("place").alias("_meant"), F.col("keyword").alias("correction"), F.col("cnt").alias("correction_cnt"))
    return ranked.join(pairs, "place").join(named, "_meant").select("keyword", "cnt", "correction", "correction_cnt")
