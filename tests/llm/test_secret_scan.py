"""Secret scan against plain regular expressions, and on a very long text."""

import hashlib
import random
import re
import time

import pytest
from pyspark.sql import functions as F

from cartwheel.llm import secret_scan

#: Random pairs are a little likelier everywhere, so any long token counts as random.
ALL_RANDOM = [1.0] * (128 * 128)
NONE_RANDOM = [-1.0] * (128 * 128)


def plain_spans(text, everything):
    """Spans as (start, kind, end), found match by match."""
    text = text or ""
    base = [(m.start(), 0, m.end()) for m in re.finditer(secret_scan.ASSIGN, text, re.A) if len(m[2]) >= 12]
    base += [(m.start(), 1, m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    base += [(m.start(), 2, m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 16]
    more = [(m.start(), 3, m.end()) for m in re.finditer(secret_scan.TOKEN, text)] if everything else []
    return sorted(base + [s for s in more if not any(b[0] < s[2] and s[0] < b[2] for b in base)])


def plain_redaction(text, spans):
    out, at = "", 0
    for start, _, end in spans:
        if start >= at:
            out += text[at:start] + "[SECRET]"
        at = max(at, end)
    return out + text[at:]


def made_up_texts():
    """Texts made up for the test: parts of credentials, some whole, in any order."""
    rng = random.Random(7)
    parts = ["password=", "Token: '", 'api_key" = ', "secret:", "AKIA", "ABCDEFGH1234567", "0123456789abcdef", "dead", " ", "\n", "é", "𝄞", ".", "Zx9Qw8Er7Ty6Ui5Op4As3", "word"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.choice([1, 5, 30, 2000]))) for _ in range(150)]
    return [None, "", " ", *texts, texts[0]]


@pytest.mark.parametrize("ratios", [ALL_RANDOM, NONE_RANDOM], ids=["all", "none"])
def test_spans_match_plain_search(spark, ratios):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secret_scan.find_secrets(docs, ratios)
    out = {r.doc_id: r for r in secret_scan.redacted(found).collect()}
    for i, text in enumerate(texts):
        want = plain_spans(text, ratios is ALL_RANDOM)
        assert [tuple(s) for s in out[i].secrets] == want
        assert out[i].text == (text if text is None else plain_redaction(text, want))


def test_long_text_takes_seconds(spark):
    lines = [hashlib.md5(str(i).encode()).hexdigest() for i in range(32_000)]  # 1 MB of made-up keys
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    began = time.monotonic()
    row = secret_scan.redacted(secret_scan.find_secrets(docs, ALL_RANDOM)).select(F.size("secrets").alias("n"), "text").first()
    assert row.n == len(lines) and row.text == "\n".join(["[SECRET]"] * len(lines))
    assert time.monotonic() - began < 60
