"""Plain versions of the document operators, and made-up documents to compare on."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

SPACE = re.compile(r"[\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, block int, score string, part string, n int"


def words(text):
    return [w for w in SPACE.split(text or "") if w]


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def made_up_documents(seed=1):
    """Rows with copies, near copies, shared passages and all kinds of odd texts; made up for the tests."""
    rng = random.Random(seed)
    vocabulary = ["the", "of", "and", "Straße", "数据", "naïve", "x", "it's", "42", "end.", "(so)", "a b", "　", "!?"] + [f"w{i}" for i in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, base = text(60), text(120)
    near = base.split(" ")
    near[50] = "other"
    texts = [text(rng.randint(1, 90)) for _ in range(25)]
    texts += [None, None, "", " \t\n", "one", "One", "two words", "two  words\n", "\x1c \x85 odd", "tab\tseparated\x0bwords\x0c"]
    texts += [base, base.upper(), base.replace(" ", "  "), " ".join(near), base + " more", passage + " " + text(30), text(30) + " " + passage, passage, passage + " " + passage]
    texts += ["again " * 100, "again " * 3000 + text(4000), "x" * 50_000, "it " * 20 + "was"]
    texts += [texts[0]] * 5
    rows = [(i, t, None if i % 7 == 0 else "en", "web", len(t or ""), i, None, "p", 1) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    return rows


def copies(rows):
    """``{doc_id: (keep_id, group_size, digest)}``."""
    key = {i: SPACE.sub(" ", t or "") for i, t, *_ in rows}
    groups = {}
    for i, k in key.items():
        groups.setdefault(k, []).append(i)
    return {i: (min(groups[k]), len(groups[k]), hashlib.sha256(k.encode()).hexdigest()) for i, k in key.items()}


def without_repeats(rows, length):
    """``{doc_id: (n_words, n_removed, kept words)}``."""
    seen, out = set(), {}
    for i, t, *_ in sorted(rows, key=lambda r: r[0]):
        w = words(t)
        gone = set()
        for s in range(len(w) - length + 1):
            window = tuple(w[s : s + length])
            if window in seen:
                gone.update(range(s, s + length))
            seen.add(window)
        out[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    return out


def near_copies(rows, run, percent=80):
    """``{doc_id: (size of the set, component)}``."""
    sets = {}
    for i, t, *_ in rows:
        w = words(lower(t))
        sets[i] = {tuple(w[s : s + run]) for s in range(len(w) - run + 1)} or ({tuple(w)} if w else set())
    part = {i: i for i in sets}
    ids = sorted(sets)
    for changed in iter(lambda: _spread(ids, sets, part, percent), False):
        assert changed
    return {i: (len(sets[i]), part[i]) for i in ids}


def _spread(ids, sets, part, percent):
    changed = False
    for a in ids:
        for b in ids:
            if part[b] < part[a] and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    part[a], changed = part[b], True
    return changed


def base_scores(rows, training):
    """``{doc_id: (tokens, known, all training tokens, base score)}``; ``training`` takes an id."""
    tokens = {i: [*words(lower(t)), None] for i, t, *_ in rows}
    counts = Counter(w for i, ws in tokens.items() if training(i) for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    return {i: (len(ws), sum(counts[w] > 0 for w in ws), total, sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in ws)) for i, ws in tokens.items()}
