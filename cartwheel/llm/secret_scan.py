"""Secret scan: known credential formats, plus strings that look random.

Three patterns find assignments, access keys and long hex runs. Beyond them, two character
Markov models are compared, one of random strings and one of ordinary identifiers: a long
token whose log-likelihood ratio clearly favours the random model is reported too. Both
models are learned from labelled samples, by default the values that the patterns find and
the ordinary words around them. Everything is built-in column functions.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import scan
from cartwheel.session import materialized

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: For these two a lower bound in the pattern finds the same runs as dropping short ones later.
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
MIN_ASSIGNED = 12

#: In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
#: Log-likelihood ratio a token must reach to count as random, in total and per character.
MIN_RATIO, MIN_RATIO_PER_CHAR = 12.0, 0.5
#: Documents whose values and words train the models when no samples are given.
TRAINING_DOCS = 4000
#: Imagined occurrences of each character pair, so unseen pairs keep a probability.
PRIOR = 0.5
#: Share of random strings taken to use all characters alike.
UNIFORM = 0.3

#: Items of an array that are worked through before their results are appended as a whole.
BLOCK = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, where ``value`` is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _blocks(items: Column) -> Column:
    """Numbers of the blocks of an array, from 0."""
    return F.sequence(F.lit(0), F.greatest(F.ceil(F.size(items) / BLOCK).cast("int") - 1, F.lit(0)))


def _running(items: Column, state: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step`` returns for each item, of type ``kind``, given a state that it hands on.

    Results are appended to the array of their block, and blocks to the whole, so the work grows
    with the number of items and not with its square.
    """

    def one(acc: Column, item: Column) -> Column:
        new, out = step(acc["state"], item)
        return F.struct(new.alias("state"), F.concat(acc["out"], F.array(out)).alias("out"))

    def all_of(v: Column) -> Column:
        empty = F.expr(f"cast(array() as array<{kind}>)")

        def block(acc: Column, k: Column) -> Column:
            part = F.aggregate(F.slice(v, k * BLOCK + 1, F.lit(BLOCK)), F.struct(acc["state"].alias("state"), empty.alias("out")), one)
            return _let(part, lambda r: F.struct(r["state"].alias("state"), F.concat(acc["out"], F.array(r["out"])).alias("out")))

        start = F.struct(state.alias("state"), F.expr(f"cast(array() as array<array<{kind}>>)").alias("out"))
        return F.aggregate(_blocks(v), start, block, lambda acc: F.flatten(acc["out"]))

    return _let(items, all_of)


def _matches(text: Column, pattern: str, kind: int, passes: Column | None = None) -> Column:
    """Spans of the matches of a pattern, from their lengths and those of the text between them.

    ``passes`` has one entry per match; matches without a true one are left out.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("match"), (found if passes is None else passes).alias("passes"))

    def step(at: Column, part: Column) -> tuple[Column, Column]:
        start = at + F.length(part["gap"])
        end = start + F.length(part["match"])
        kept = F.lit(True) if passes is None else part["passes"]
        return end, F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), kept.alias("kept"))

    spans = F.filter(_running(parts, F.lit(0), "struct<start:int,kind:int,end:int,kept:boolean>", step), lambda s: s["kept"] & s["end"].isNotNull())
    return F.when(text.rlike(pattern), F.transform(spans, _span)).otherwise(F.expr("cast(array() as array<struct<start:int,kind:int,end:int>>)"))


def _span(s: Column) -> Column:
    return F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))


def _without_touching(spans: Column) -> Column:
    """Ordered spans without those of the last kind that overlap one of another kind.

    One pass compares each with the spans that start before it, another with those after it.
    """
    kind = "struct<start:int,kind:int,end:int,clear:boolean>"
    other = lambda s: s["kind"] < len(KINDS) - 1
    marked = lambda s, clear: F.struct(s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"), clear.alias("clear"))

    def forward(end: Column, s: Column) -> tuple[Column, Column]:
        return F.when(other(s), F.greatest(end, s["end"])).otherwise(end), marked(s, other(s) | (end <= s["start"]))

    def backward(start: Column, s: Column) -> tuple[Column, Column]:
        return F.when(other(s), s["start"]).otherwise(start), marked(s, s["clear"] & (other(s) | (start >= s["end"])))

    there = _running(spans, F.lit(0), kind, forward)
    back = _running(F.reverse(there), F.lit(2**31 - 1), kind, backward)
    return F.transform(F.filter(F.reverse(back), lambda s: s["clear"]), _span)


def markov_samples(docs: DataFrame, rows: int = TRAINING_DOCS) -> DataFrame:
    """Labelled samples (value, is_random) from at most ``rows`` documents: the values that the
    credential patterns find are random, words of letters and underscores are not. Documents are
    chosen by a hash of their key, so the sample spans all sources and is the same on every run."""
    keyed = docs.select(F.col("text").cast("string").alias("text"), F.xxhash64("doc_id", "text").alias("key"))
    # only keys are sorted; repeated rows share theirs and count once
    last = keyed.select("key").orderBy("key").limit(rows).agg(F.max("key")).first()[0]
    text = materialized(keyed.filter(F.col("key") <= F.lit(last)).groupBy("key").agg(F.first("text").alias("text")), "secret-samples")
    values = F.concat(F.regexp_extract_all("text", F.lit(ASSIGN), F.lit(2)), F.regexp_extract_all("text", F.lit(ACCESS), F.lit(0)), F.regexp_extract_all("text", F.lit(HEX), F.lit(0)))
    words = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z_]{6,}(?![A-Za-z0-9+/_=-])"), F.lit(0))
    random = text.select(F.explode(values).alias("value"), F.lit(True).alias("is_random")).filter(F.length("value") >= MIN_ASSIGNED)
    return random.unionByName(text.select(F.explode(words).alias("value"), F.lit(False).alias("is_random")))


def train_markov(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of each pair of ASCII characters, random over ordinary.

    The list has 128 x 128 entries, at 128 * first + second. Pairs are counted in Spark; only
    the counts, at most two per pair, reach this process.
    """
    pairs = F.transform(F.sequence(F.lit(1), F.length("value") - 1), lambda i: F.substring(F.col("value"), i, F.lit(2)))
    counts = samples.filter(F.length("value") >= 2).select("is_random", F.explode(pairs).alias("pair")).groupBy("is_random", "pair").count()
    seen: dict[bool, dict[int, dict[int, int]]] = {True: {}, False: {}}
    for row in counts.filter(F.length("pair") == F.octet_length("pair")).collect():
        a, b = map(ord, row.pair)
        seen[row.is_random].setdefault(a, {})[b] = row["count"]
    alphabet = 65  # letters, digits and the three signs that join them

    def logp(kind: bool, a: int, b: int) -> float:
        after = seen[kind].get(a, {})
        p = (after.get(b, 0) + PRIOR) / (sum(after.values()) + PRIOR * alphabet)
        # samples of random strings may lack whole alphabets, so some are taken to be uniform
        return math.log((1 - UNIFORM) * p + UNIFORM / alphabet if kind else p)

    return [logp(True, a, b) - logp(False, a, b) for a in range(128) for b in range(128)]


def find_secrets(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` with ``secrets``: an array of (start, kind, end), ordered, counted in characters.

    ``kind`` is a place in ``KINDS``. Random-looking tokens that touch a span of another kind
    are left to it. Null and empty texts have an empty array.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    table = F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")

    def looks_random(token: Column) -> Column:
        codes = F.transform(F.split(token, ""), F.ascii)
        pair = lambda acc, c: F.struct((acc["sum"] + F.coalesce(F.get(table, acc["last"] * 128 + c), F.lit(0.0))).alias("sum"), c.alias("last"))
        # nothing comes before the first character, so its place lies outside the table
        start = F.struct(F.lit(0.0).alias("sum"), F.lit(len(ratios)).alias("last"))
        return F.aggregate(codes, start, pair, lambda acc: acc["sum"]) >= F.greatest(F.lit(MIN_RATIO), MIN_RATIO_PER_CHAR * F.length(token))

    long_enough = F.transform(F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2)), lambda v: F.length(v) >= MIN_ASSIGNED)
    random = F.transform(F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0)), looks_random)
    found = (_matches(text, ASSIGN, 0, long_enough), _matches(text, ACCESS, 1), _matches(text, HEX, 2), _matches(text, TOKEN, 3, random))
    spans = _let(F.array_sort(F.concat(*found)), lambda s: F.when(F.size(s) > 1, _without_touching(s)).otherwise(s))
    return docs.select("*", spans.alias("secrets"))


def redacted(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every span of ``secrets`` in ``text`` replaced by ``mark``; null stays null.

    Of overlapping spans the first is replaced, and the rest of the others goes with it.
    """
    text = F.col("text")

    def step(at: Column, s: Column) -> tuple[Column, Column]:
        out = F.struct(at.alias("after"), s["start"].alias("start"), F.greatest(at, s["end"]).alias("end"))
        return F.greatest(at, s["end"]), out

    def replaced(spans: Column) -> Column:
        def block(k: Column) -> Column:
            # a block's own part of the text is cut out once; its spans are then near its start
            part = F.slice(spans, k * BLOCK + 1, F.lit(BLOCK))
            first, last = (F.get(spans, i) for i in (k * BLOCK, F.least((k + 1) * BLOCK, F.size(spans)) - 1))
            cut = F.struct(first["after"].alias("from"), F.substring(text, first["after"] + 1, last["end"] - first["after"]).alias("text"), part.alias("spans"))
            before = lambda b, s: F.substring(b["text"], s["after"] - b["from"] + 1, F.greatest(s["start"] - s["after"], F.lit(0)))
            new = lambda b, s: F.when(s["start"] >= s["after"], F.concat(before(b, s), F.lit(mark))).otherwise("")
            return _let(cut, lambda b: F.array_join(F.transform(b["spans"], lambda s: new(b, s)), ""))

        rest = F.substring(text, F.element_at(spans, -1)["end"] + 1, F.length(text))
        return F.concat(F.array_join(F.transform(_blocks(spans), block), ""), rest)

    spans = _running(F.col("secrets"), F.lit(0), "struct<after:int,start:int,end:int>", step)
    return docs.withColumn("text", F.when(F.size("secrets") > 0, _let(spans, replaced)).otherwise(text))


def _listed(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts per format, a digest of their spans, and all spans."""
    docs = scan(spark, data_dir, "documents").select("doc_id", "text")
    found = find_secrets(docs, train_markov(markov_samples(docs)))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(n).alias(f"n_{k}") for n, k in enumerate(KINDS[:3])),
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] < 3)).cast("binary"), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
