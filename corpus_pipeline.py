"""From raw documents to training tokens, one stage after the other.

Low-quality texts go, one document of each group of near duplicates stays, texts that hold
benchmark questions go, secrets are blacked out, and the rest is encoded.

Documents may have further columns of any name; every stage hands them on. Null, empty and very
short texts fail the quality rules. Rows that repeat a document are near duplicates of each other,
so one stays. A stage given no documents returns none.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm import decontamination, jaccard_join, quality_rules, secret_scan, sentencepiece_codec
from cartwheel.llm.tables import scan
from cartwheel.session import materialized

#: Columns that stages work with. All others travel in one struct, so their names can't clash.
USED = ("doc_id", "text", "lang", "source", "n_chars")

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keeps_columns(stage: Stage) -> Stage:
    """``stage`` for documents with further columns, which it returns in their places.

    Columns that the stage adds come last and replace further columns of the same name.
    """

    @functools.wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        more = [c for c in docs.columns if c not in USED]
        if not more:
            return stage(spark, docs, data_dir)
        packed = docs.select(*(c for c in docs.columns if c in USED), F.struct(*(F.col(f"`{c}`") for c in more)).alias("_further_columns"))
        out = stage(spark, packed, data_dir)
        added = [c for c in out.columns if c not in packed.columns]
        kept = [F.col(f"_further_columns.`{c}`") if c in more else F.col(c) for c in docs.columns if c not in added and (c in more or c in out.columns)]
        return out.select(*kept, *added)

    return run_stage


@keeps_columns
def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.judged(docs).filter("kept").select(*docs.columns)


@keeps_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return jaccard_join.one_of_each(docs)


@keeps_columns
def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark questions."""
    return decontamination.without_leaks(docs, scan(spark, data_dir, "benchmark"))


@keeps_columns
def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    ratios = secret_scan.train_markov(secret_scan.markov_samples(docs))
    out = secret_scan.redacted(secret_scan.find_secrets(docs, ratios)).select(*docs.columns)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


@keeps_columns
def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to its text."""
    out = sentencepiece_codec.tokenized(docs, sentencepiece_codec.read_model())
    plain = F.replace(F.coalesce("text", F.lit("")), F.lit(sentencepiece_codec.SPACE), F.lit(" "))
    round_trip = (F.col("decoded") == plain).alias("round_trip")
    return out.select(*(c for c in docs.columns if c != "text"), F.size("ids").cast("long").alias("n_tokens"), "ids", round_trip)


STAGES = [
    ("quality rules", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", hide_secrets),
    ("sentencepiece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each is written out and read by the next."""
    docs = scan(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
