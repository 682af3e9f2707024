"""Phrases whose words belong together, by branch and bound.

A phrase of two to five words scores by how much more often it occurs than its two parts would by
chance, at the cut where that is least. Most phrases that occur often enough score low, so they
are never counted. The score at any cut is at most 1000 times the word count of the language over
the count of either part, and the first and the last word are parts of a phrase. Hence a phrase
scores no more than its more frequent end word allows.

Phrases grow one word at a time, in order of what their ends allow. All pairs are scored first.
The score at the end of each language's list then rules out end words for longer phrases, and
each further length raises that score again. When no open phrase can reach it, ties included, the
list is settled. A phrase is also grown only from parts that are frequent enough themselves.

Words are 64-bit hashes of language and word while phrases are counted. Filters say which words
and which shorter phrases may still grow: bit arrays of a fixed size, whatever the input. Another
one holds the hash values that enough phrases share, so that the many phrases seen once or twice
are counted as bare numbers and never move with their words. A false hit in a filter only means a
phrase counted in vain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.bit_filters import FILTER_BITS, bit_filter, in_filter, unpacked
from cartwheel.llm.tables import scan, slices
from cartwheel.session import materialized

LONGEST = 5
MIN_COUNT = 100
LIMIT = 2000
#: Where a text is cut into pieces that phrases do not span.
BREAKS = r"[.,;:!?\n\x0B\f\r]+"
#: Words handled at once; an Arrow batch may hold many more.
SLICE = 500_000


def _words() -> Column:
    """The words of a text in lower case, with a line break between pieces and at the end."""
    lowered = F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase)
    return F.split(F.concat(F.regexp_replace(lowered, BREAKS, " \n "), F.lit(" \n")), "[ \t]+")


def _is_word(word: Column) -> Column:
    return ~word.isin("", "\n")


def frequent_words(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``lang``, ``word``, ``code``, ``times`` and ``n``, all words of the language counted."""
    words = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.explode(_words()).alias("word")).filter(_is_word(F.col("word")))
    counts = materialized(words.groupBy("lang", "word").agg(F.count("*").alias("times")), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("times").alias("n"))
    frequent = counts.filter(F.col("times") >= min_count).join(totals, "lang")
    return materialized(frequent.select("lang", "word", F.xxhash64("lang", "word").alias("code"), "times", "n"), "frequent-words")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.ListArray]:
    """The only column of the batches, in slices of about ``SLICE`` words."""
    for batch in batches:
        texts = batch.column(0)
        for start, end in slices(texts.offsets.to_numpy()[1:], SLICE):
            yield texts.slice(start, end - start)


def word_runs(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """Per document the codes of its frequent words, ``codes``, with a zero where a run of them
    ends. Runs of one word hold no phrase and are left out."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = unpacked(frequent)
        for texts in _texts(batches):
            codes = texts.flatten().to_numpy()
            codes = np.where(in_filter(bits, codes), codes, 0)
            there = np.concatenate([[False], codes != 0, [False]])
            in_run = there[1:-1] & (there[:-2] | there[2:])
            kept = in_run | np.concatenate([[False], in_run[:-1]])
            sizes = np.concatenate([[0], np.cumsum(kept)])[texts.offsets.to_numpy() - texts.offsets[0].as_py()]
            values = pa.array(np.where(in_run, codes, 0)[kept])
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), values)], names=["codes"])

    lang = F.coalesce("lang", F.lit("und"))
    codes = F.transform(_words(), lambda w: F.when(_is_word(w), F.xxhash64(lang, w)).otherwise(F.lit(0).cast("long")))
    found = docs.select(codes.alias("codes")).mapInArrow(runs, "codes array<long>")
    return materialized(found.filter(F.size("codes") > 0), "word-runs")


Filters = dict[str, Broadcast]


def _grown(length: int, filters: Filters, only_code: bool = False) -> Callable:
    """Lists each place of the phrases of ``length`` words that may still matter.

    That is, those with an end word in the filter ``ends`` whose shorter phrase at that end is in
    ``shorter``, and which are in ``enough`` themselves. A filter that is not there lets all pass.
    A row has the words, a hash of them all, and the words before and after, zero if rare.
    """
    names = ["code"] if only_code else [*(f"w{i}" for i in range(length)), "code", "before", "after"]

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = {name: unpacked(packed) for name, packed in filters.items()}
        for texts in _texts(batches):
            codes = np.concatenate([[0], texts.flatten().to_numpy(), np.zeros(length, np.int64)])
            gaps = np.concatenate([[0], np.cumsum(codes == 0)])
            at = np.flatnonzero(gaps[length:] == gaps[:-length])
            words = [codes[at + i] for i in range(length)]
            kept = np.ones(len(at), bool)
            if "ends" in bits:
                starts, stops = (in_filter(bits["ends"], words[i]) for i in (0, -1))
                head, tail = (in_filter(bits["shorter"], _phrase_code(part)) for part in (words[:-1], words[1:]))
                kept = (starts | stops) & (head | ~starts) & (tail | ~stops)
            if "enough" in bits:
                kept &= in_filter(bits["enough"], _phrase_code(words))
            at, words = at[kept], [w[kept] for w in words]
            code = _phrase_code(words)
            columns = [(code & ((1 << FILTER_BITS) - 1)).astype(np.int32)] if only_code else [*words, code, codes[at - 1], codes[at + length]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=names)

    return grow


def _phrase_code(words: list[np.ndarray]) -> np.ndarray:
    """One hash for the words of each phrase, in order."""
    code = words[0].view(np.uint64)
    for w in words[1:]:
        code = code * np.uint64(0x9E3779B97F4A7C15) + w.view(np.uint64)
    return code.view(np.int64)


def count_phrases(runs: DataFrame, length: int, filters: Filters, min_count: int) -> DataFrame:
    """Phrases of ``length`` words found ``min_count`` times or more: ``phrase`` (its codes),
    ``code``, ``times``, and ``extended``, whether one word always stands before or after it."""
    values = runs.mapInArrow(_grown(length, filters, only_code=True), "code int").groupBy("code")
    enough = bit_filter(values.count().filter(F.col("count") >= min_count).select(F.col("code").cast("long")))
    words = [f"w{i}" for i in range(length)]
    schema = ", ".join(f"{c} long" for c in [*words, "code", "before", "after"])
    sides = [f(c).alias(f"{f.__name__}_{c}") for c in ("before", "after") for f in (F.min, F.max)]
    counted = runs.mapInArrow(_grown(length, {**filters, "enough": enough}), schema).groupBy(*words, "code").agg(F.count("*").alias("times"), *sides)
    always = [(F.col(f"min_{c}") == F.col(f"max_{c}")) & (F.col(f"min_{c}") != 0) for c in ("before", "after")]
    kept = counted.filter(F.col("times") >= min_count)
    return materialized(kept.select(F.array(*words).alias("phrase"), "code", "times", (always[0] | always[1]).alias("extended")), "phrases")


def score(phrases: DataFrame, known: DataFrame, words: DataFrame) -> DataFrame:
    """``phrases`` with ``lang``, ``n``, and the lowest ``score`` of all cuts with the counts ``l``
    and ``r`` of its parts. ``known`` has the counts of all words and phrases that may be parts.

    A phrase with an uncounted part is left out: one of its ends is ruled out already.
    """
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.size("phrase") - 1)))
    parts = cuts.withColumns({
        "left": F.slice("phrase", F.lit(1), F.col("cut")),
        "right": F.slice("phrase", F.col("cut") + 1, F.size("phrase") - F.col("cut")),
        "first": F.col("phrase")[0],
    })
    for side, count in (("left", "l"), ("right", "r")):
        parts = parts.join(known.select(F.col("phrase").alias(side), F.col("times").alias(count)), side)
    parts = parts.join(words.select(F.col("code").alias("first"), "lang", "n"), "first")
    # whole numbers of up to 38 digits, divided without rounding
    wide = [F.col(c).cast("decimal(38,0)") for c in ("times", "n", "l", "r")]
    value = F.call_function("div", wide[0] * wide[1] * 1000, wide[2] * wide[3])
    best = F.min(F.struct(value.alias("score"), "cut", "l", "r")).alias("best")
    scored = parts.groupBy("lang", "n", "phrase", "times", "extended").agg(best, F.count("*").alias("cuts"))
    whole = scored.filter(F.col("cuts") == F.size("phrase") - 1)
    return materialized(whole.select("lang", "n", "phrase", "times", "extended", "best.score", "best.l", "best.r"), "scored")


def _open_ends(words: DataFrame, surviving: DataFrame, limit: int) -> DataFrame:
    """Codes of words that allow a phrase the score at the end of its language's list."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))
    last = surviving.withColumn("place", place).filter(F.col("place") == limit).select("lang", "score")
    allowed = F.floor(F.col("n").cast("decimal(38,0)") * 1000 / F.col("times"))
    return words.join(last, "lang", "left").filter(F.col("score").isNull() | (allowed >= F.col("score"))).select("code")


def collocations(docs: DataFrame, limit: int = LIMIT, min_count: int = MIN_COUNT, longest: int = LONGEST) -> DataFrame:
    """The first ``limit`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a`` (its
    count), ``l`` and ``r`` (of its parts), ``n`` (all words of the language) and ``score``.

    A phrase that never occurs outside one longer phrase is left out. Equal scores are ordered by
    count, then by phrase. A null language is ``und``, a null text has no words, and repeated rows
    count each time.
    """
    words = frequent_words(docs, min_count)
    runs = word_runs(docs, bit_filter(words.select("code")))
    known = words.select(F.array("code").alias("phrase"), "times")
    surviving, filters = None, {}
    for length in range(2, longest + 1):
        phrases = count_phrases(runs, length, filters, min_count)
        scored = score(phrases, known, words).filter(~F.col("extended") | (F.size("phrase") == longest))
        surviving = scored if surviving is None else surviving.unionByName(scored)
        if length < longest:
            known = known.unionByName(phrases.select("phrase", "times"))
            filters = {"ends": bit_filter(_open_ends(words, surviving, limit)), "shorter": bit_filter(phrases.select("code"))}
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("times"))
    first = surviving.withColumn("place", F.rank().over(by_score)).filter(F.col("place") <= limit)
    spelled = (
        first.select("*", F.posexplode("phrase").alias("at", "code")).join(words.select("code", "word"), "code")
        .groupBy("lang", "n", "phrase", "times", "score", "l", "r")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("text"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("times"), "text"))
    ranked = spelled.withColumn("rank", rank).filter(F.col("rank") <= limit)
    return ranked.select("lang", F.col("rank").cast("long"), F.col("text").alias("phrase"), F.col("times").alias("a"), "l", "r", "n", "score")


def run_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 phrases of each language of the documents."""
    return collocations(scan(spark, data_dir, "documents"))
