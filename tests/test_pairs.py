"""Keyword pairs with a-priori pruning against brute force, on made-up lines."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from querylens.operators import pairs


def brute_force(lines, n):
    counts = Counter()
    for words in lines:
        for a, b in itertools.combinations(sorted(set(words), key=str.encode), 2):
            counts[(a, b)] += 1
    kept = sorted(set(counts.values()), reverse=True)[:n]
    return {(a, b, c) for (a, b), c in counts.items() if c >= kept[-1]}


def test_threshold_is_lowered_until_the_answer_is_exact(spark, monkeypatch):
    rng = random.Random(7)
    vocab = [f"w{i}" for i in range(40)] + ["Z", "a", "天"]
    lines = [[rng.choice(vocab) for _ in range(rng.randint(0, 9))] for _ in range(400)]
    lines += [["a", "Z", "a"]] * 50
    rows = [(list(words), n) for words, n in Counter(map(tuple, lines)).items()]
    df = spark.createDataFrame(rows, "keywords array<string>, lines bigint")
    monkeypatch.setattr(pairs, "START_RANK", 1)
    for n in (1, 5, 30):
        got = {tuple(r) for r in pairs.top_pairs(df, n).collect()}
        assert got == brute_force(lines, n)
