"""Quality rules whose thresholds adapt to each language and source.

Fixed cutoffs suit one kind of text and misjudge another. Here every document is measured,
the measures of each (language, source) group are summarised in mergeable quantile sketches,
and a document is rejected when a measure lies far outside what is usual in its own group.
Groups with few documents use the merged sketches of their language, then of the whole
table. The sketches merge, so a group of any size is summarised where its rows lie.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import broadcast_if_small, scan
from cartwheel.session import materialized

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
UPPER = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ!"
WINDOW = 8

#: Fewest words of a document, and the largest share of its words in repeated windows.
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: Measures with adaptive limits, each with the distance from the median that is always
#: allowed, so that a group of near-identical texts does not reject its slightest outlier.
ALLOWED = {"symbol_share": 0.05, "shout_share": 0.15, "repeat_share": 0.15, "dup_line_share": 0.25, "word_length": 3.0}
#: Quartile distances from the median beyond which a measure is an outlier.
SPREADS = 6.0
#: Documents a group needs for thresholds of its own.
MIN_GROUP = 100

MEASURES = pa.struct(
    [(n, pa.int64()) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper")]
)


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a window of ``window`` words found twice or more, the first included."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for i in range(window):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    ordered = np.sort(mixed)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    at = np.flatnonzero(np.isin(mixed, twice))
    return int(np.minimum(np.diff(at), window).sum()) + window


def measure_text(text: bytes | None) -> tuple[int, ...]:
    """The measures of one UTF-8 text, in the order of ``MEASURES``; null counts as empty."""
    if not text:
        return (0,) * len(MEASURES)
    words = text.split()
    solid = text.translate(None, SPACE)
    codes = np.frombuffer(solid, np.uint8)
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        int(np.count_nonzero((codes & 0xC0) != 0x80)),
        len(solid) - len(solid.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(solid) - len(solid.translate(None, UPPER)),
    )


def _measure(texts: pa.Array) -> pa.Array:
    rows = np.array([measure_text(t.as_py()) for t in texts.cast(pa.large_binary())], np.int64).reshape(-1, len(MEASURES))
    return pa.StructArray.from_arrays([pa.array(c) for c in rows.T], fields=list(MEASURES))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct column ``quality``: the counts, the shares that adaptive limits
    judge, and ``base_failed`` for texts that are too short or mostly repetition."""
    measure = F.arrow_udf(_measure, "struct<" + ",".join(f"{f.name}:bigint" for f in MEASURES) + ">")
    q = F.col("quality")
    share = lambda part, whole: F.when(q[whole] > 0, q[part] / q[whole]).otherwise(0.0)
    shares = {
        "symbol_share": share("n_symbols", "word_chars"),
        "shout_share": share("n_upper", "word_chars"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "word_length": share("word_chars", "n_words"),
    }
    failed = (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])
    out = docs.withColumn("quality", measure("text"))
    return out.withColumn("quality", F.struct("quality.*", *(c.alias(n) for n, c in shares.items()), failed.alias("base_failed")))


def group_limits(quality: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """Limits per (language, source) from quantile sketches of ``measured`` rows.

    One row per group found: its keys, and per measure the lowest and highest usual value.
    Texts that fail the base rules do not count, so a flood of junk does not set the norm.
    """
    usable = quality.filter(~F.col("quality.base_failed"))
    sketches = [F.kll_sketch_agg_double(f"quality.{m}").alias(m) for m in ALLOWED]
    own = usable.groupBy(F.col(lang).alias("lang"), F.col(source).alias("source")).agg(F.count("*").alias("n"), *sketches)
    merged = [F.kll_merge_agg_double(m).alias(m) for m in ALLOWED]
    per_lang = own.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    overall = own.groupBy().agg(F.sum("n").alias("n"), *merged)

    def limits(df: DataFrame, name: str) -> DataFrame:
        def bounds(m: str):
            at = lambda q: F.kll_sketch_get_quantile_double(m, F.lit(q))
            reach = lambda q: F.greatest(F.lit(ALLOWED[m]), SPREADS * F.abs(at(q) - at(0.5)))
            return F.struct((at(0.5) - reach(0.25)).alias("low"), (at(0.5) + reach(0.75)).alias("high")).alias(m)

        keys = [c for c in ("lang", "source") if c in df.columns]
        return df.filter(F.col("n") > 0).select(*keys, F.struct("n", *map(bounds, ALLOWED)).alias(name))

    out = limits(own, "own").join(limits(per_lang, "by_lang").withColumnRenamed("lang", "l"), F.col("lang").eqNullSafe(F.col("l")), "left")
    out = out.join(F.broadcast(limits(overall, "overall")), F.lit(True), "left")
    best = F.when(F.col("own.n") >= MIN_GROUP, F.col("own")).when(F.col("by_lang.n") >= MIN_GROUP, F.col("by_lang"))
    return out.select("lang", "source", best.otherwise(F.col("overall")).alias("limits"))


def judged(docs: DataFrame) -> DataFrame:
    """``docs`` with ``quality`` (see ``measured``) and ``kept``, the verdict of all rules.

    Every row gets a verdict: null or empty texts fail, repeated rows are judged alike, and
    null languages or sources form groups of their own.
    """
    quality = measured(docs)
    # written once: sketches are drawn at random, and every text should meet the same limits
    limits = broadcast_if_small(materialized(group_limits(quality), "quality-limits")).select(
        F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), "limits"
    )
    usual = F.lit(True)
    for m in ALLOWED:
        usual &= F.col(f"quality.{m}").between(F.col(f"limits.{m}.low"), F.col(f"limits.{m}.high"))
    same = F.col("lang").eqNullSafe(F.col("limit_lang")) & F.col("source").eqNullSafe(F.col("limit_source"))
    out = quality.join(limits, same, "left")
    return out.select(*docs.columns, "quality", (~F.col("quality.base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = scan(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    return judged(docs).select("doc_id", *(f"quality.{n}" for n in names), "kept")
