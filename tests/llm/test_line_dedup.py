"""Line removal against a brute-force version. The texts are made up for the tests."""

import random
import string

import pytest

from cartwheel.llm import line_dedup as L

WHITE = " \t\n\x0b\x0c\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(rows, min_chars=10):
    first = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            key = line.strip(WHITE).translate(LOWER)
            first[key] = min(first.get(key, i), i)
    out = {}
    for i, text in rows:
        lines = (text or "").split("\n")
        keys = [line.strip(WHITE).translate(LOWER) for line in lines]
        kept = [line for line, key in zip(lines, keys, strict=True) if len(key) < min_chars or first[key] == i]
        out.setdefault(i, []).append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return {i: sorted(v) for i, v in out.items()}


def found(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.doc_id, []).append((r.n_lines, r.n_dropped, r.kept))
    return {i: sorted(v) for i, v in out.items()}


@pytest.mark.parametrize("partitions", [1, 8, 61])
def test_matches_brute_force(spark, partitions):
    rng = random.Random(partitions)
    pool = ["A shared notice ", "a shared NOTICE\r", "\tÉtage numéro deux", "étage numéro deux", "short", "", "x" * 10, "x" * 9, "\x0bthe very common line\x0c"]
    rows = []
    for i in range(60):
        lines = rng.choices(pool, k=rng.randint(0, 9)) + [f"own line number {i}"] * rng.randint(0, 2)
        lines += ["the very common line"] * rng.choice((0, 1, 40))
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, "the very common line\n" * 3000)]
    rng.shuffle(rows)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        got = found(L.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert got == brute_force(rows)


def test_repeated_ids_and_rows(spark):
    rows = [(1, "one line of text\nother"), (1, "first\none line of text"), (2, "One line of text"), (2, "One line of text"), (None, "nobody's own line"), (3, "nobody's own line")]
    got = found(L.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS keep", "2 AS copy", "3 AS line")))
    assert got == {
        1: [(2, 0, "first\none line of text"), (2, 0, "one line of text\nother")],
        2: [(1, 1, ""), (1, 1, "")], None: [(1, 0, "nobody's own line")], 3: [(1, 1, "")],
    }


def test_empty_table(spark):
    assert L.without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_ranges_that_share_a_key():
    # the key (5, 5) begins in document 2 of range 0 and fills ranges 1 and 2; range 3 has its own
    borders = [(2, [5, 5, 9, 5, 5, 9]), (0, [1, 1, 1, 5, 5, 2]), (1, [5, 5, 2, 5, 5, 2]), (3, [5, 5, 9, 7, 7, 1]), (4, [7, 7, 1, 8, 8, 1])]
    assert L.continued_ranges(borders) == [2, 3]
