"""Phrase mining against a brute-force version. The texts are made up for the tests."""

import random
import re
import string
from collections import Counter, defaultdict

import pytest

from cartwheel.llm.collocations import collocations

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows, limit, min_count, longest=5):
    pieces = defaultdict(list)
    for lang, text in rows:
        pieces[lang or "und"] += [re.findall(r"[^ \t]+", p) for p in re.split(r"[.,;:!?\n\x0b\f\r]", (text or "").translate(LOWER))]
    out = []
    for lang, found in pieces.items():
        f = Counter(tuple(p[i : i + k]) for p in found for k in range(1, longest + 1) for i in range(len(p) - k + 1))
        n = sum(map(len, found))
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        inside = {q[i:j] for q, b in candidates.items() for i in range(len(q)) for j in range(i + 2, len(q) + 1)
                  if j - i < len(q) and b >= f[q[i:j]]}
        rows_out = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows_out.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(rows_out)[:limit], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.mark.parametrize("limit", [3, 25, 2000])
def test_matches_brute_force(spark, limit):
    rng = random.Random(limit)
    vocabulary = [f"w{i}" for i in range(25)] + ["Été", "über"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    fixed = ["rare pair", "one two three four five six", "w0 bank of W1", "again again again again"]
    rows = []
    for i in range(400):
        words = rng.choices(vocabulary, weights, k=rng.randint(0, 40))
        for phrase in fixed:
            if rng.random() < 0.3:
                words.insert(rng.randint(0, len(words)), phrase)
        text = "".join(w + rng.choice(["  ", " ", " ", " ", "\t", ", ", ".\n"]) for w in words)
        rows.append((rng.choice(["en", "en", "de", None]), text))
    rows += [("en", None), ("en", ""), ("fr", " ,, "), ("fr", "only once")]
    got = collocations(spark.createDataFrame(rows, "lang string, text string"), limit=limit, min_count=8)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, limit, 8)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
