"""Token alignment against a brute-force version. The texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from cartwheel.llm import token_alignment as T

TEXTS = [
    "Hello world, hello again.", "The quick brown fox isn't 1234 years old!", "naïve café 東京 🙂🙂", "  two  spaces \n\n and a break ",
    "<|endoftext|> and </s> are plain text", "a piece ▁ sign does not come back", "", None, " ", "word " * 700, "hello world", "hello world",
]


def brute_force(texts, vocabularies):
    """By whole byte ranges: every A and B token of a text are compared with each other."""
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    reference.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        sides = []
        if text:
            a = reference.encode(" " + text, add_special_tokens=False).ids
            for ids, table in ((a, vocabularies.a_bytes), (vocabularies.b.encode(text), vocabularies.b_bytes)):
                at, tokens = 0, []
                for i in ids:
                    tokens.append((i, at, at + len(table[i])))
                    at += len(table[i])
                sides.append(tokens)
            if any(b"".join(t[i] for i, _, _ in s) != (" " + text).encode() for s, t in zip(sides, (vocabularies.a_bytes, vocabularies.b_bytes), strict=True)):
                sides = []
        a, b = sides or ([], [])
        links = [(i, j) for i, s, e in a for j, u, v in b if s < v and u < e]
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        groups, start = [], 0
        for end in ends:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (a, b)))
            start = end
        counts.update(links)
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""))
    best = {}
    for (_, j), c in counts.items():
        best[j] = max(best.get(j, 0), c)
    return [
        (n_a, n_b, n_groups, len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest)
        for n_a, n_b, n_groups, links, digest in rows
    ]


@pytest.mark.parametrize("frequent_parts", [1, 40, T.FREQUENT_PARTS])
def test_matches_brute_force(spark, model, frequent_parts):
    byte_vocab = T.read_byte_vocabulary()
    rng = random.Random(7)
    texts = TEXTS + ["".join(rng.choices("abc é東\t\n.,1", k=60)) for _ in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 AS pairs", "2 AS row", "3 AS size")
    got = T.token_links(docs, byte_vocab, model, frequent_parts).orderBy("doc_id")
    rows = [tuple(r) for r in got.select("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()]
    assert rows == brute_force(texts, T.Vocabularies(byte_vocab, model))


def test_repeated_rows_and_empty_table(spark, model):
    byte_vocab = T.read_byte_vocabulary()
    schema = "doc_id long, text string"
    rows = T.token_links(spark.createDataFrame([(1, "same text"), (1, "same text"), (None, "same text")], schema), byte_vocab, model).collect()
    assert len(rows) == 3 and len({tuple(r)[1:] for r in rows}) == 1
    assert T.token_links(spark.createDataFrame([], schema), byte_vocab, model).count() == 0
