"""Removal of lines that an earlier document already holds.

Menus, notices and other boilerplate repeat line by line over many documents. A line is known by
its key: the line without white space at its ends and with A to Z in lower case. Only the first
document that holds a key keeps its lines; shorter keys than ``MIN_CHARS`` are left alone.

Keys are hashed to 128 bits and dealt into ranges ordered by hash, then document, then place. A
single pass over each range meets every key's first document first and lists all later holders.
A key held by a third of all lines simply fills many ranges. Each range then also needs to know
in which document its first key began; that comes from one small row per range.

The result is a compressed bitmap per document, one bit a line, which marks the lines to keep.
Texts themselves are not moved until somebody applies the bitmaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from cartwheel.llm.tables import scan
from cartwheel.session import materialized

WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Characters a key needs to be compared at all.
MIN_CHARS = 10
#: Place of a line: hash of its key, document, hash of the text (for repeated ids), line number.
PLACE = ["hash_1", "hash_2", "document", "copy", "line_no"]

REPEATS = pa.schema([
    ("document", pa.int64()), ("copy", pa.int64()), ("line_no", pa.int32()),
    ("first_of_range", pa.int32()), ("border", pa.list_(pa.int64())),
])


def _identity() -> list[Column]:
    """The key of a row: its document, nulls as the smallest one, and the hash of its text."""
    document = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    return [document.alias("document"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("copy")]


def line_places(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The columns of ``PLACE`` for every line whose key has at least ``min_chars`` characters."""
    lowered = F.translate("text", ascii_uppercase, ascii_lowercase)
    lines = docs.select(*_identity(), F.posexplode(F.split(lowered, "\n")).alias("line_no", "line"))
    keys = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).filter(F.length("line") >= min_chars)
    # a different start gives a second, independent hash
    return keys.select(F.xxhash64("line").alias("hash_1"), F.xxhash64(F.lit(1), "line").alias("hash_2"), *PLACE[2:])


def _later_holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Over the ordered places of one range: all lines of a key outside its first document.

    Lines of the first key in its first document may have an earlier holder in another range, so
    they are listed under the number of this range. A last row has the range's borders: the first
    key and its document, and the last key and the document where it began.
    """
    number = TaskContext.get().partitionId()
    opening, current = None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(c).to_numpy() for c in PLACE]
        one, two, document = columns[:3]
        changed = np.concatenate([[current is None or current[:2] != (one[0], two[0])], (one[1:] != one[:-1]) | (two[1:] != two[:-1])])
        began = np.maximum.accumulate(np.where(changed, np.arange(len(one)), -1))
        first = np.where(began >= 0, document[began], current[2] if current else 0)
        opening = opening or (one[0], two[0], document[0])
        current = (one[-1], two[-1], first[-1])
        open_rows = (one == opening[0]) & (two == opening[1]) & (document == opening[2])
        listed = np.flatnonzero((document != first) | open_rows)
        ranges = pa.array(np.full(len(listed), number, np.int32), mask=~open_rows[listed])
        kept = [pa.array(c[listed]) for c in columns[2:]]
        yield pa.RecordBatch.from_arrays([*kept, ranges, pa.nulls(len(listed), REPEATS.field("border").type)], schema=REPEATS)
    if opening:
        border = [int(x) for x in (*opening, *current)]
        rows = [{"first_of_range": number, "border": border}]
        yield pa.RecordBatch.from_pylist(rows, schema=REPEATS)


def continued_ranges(borders: list[tuple[int, list[int]]]) -> list[int]:
    """Ranges whose first key began in an earlier range and in a smaller document."""
    out, current = [], None
    for number, (*first, first_document, last_1, last_2, last_document) in sorted(borders):
        continues = current is not None and current[0] == first
        if continues and current[1] != first_document:
            out.append(number)
        if not (continues and first == [last_1, last_2]):
            current = ([last_1, last_2], last_document)
    return out


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``document``, ``copy`` and ``line_no`` of every line whose key a smaller document holds."""
    spark = docs.sparkSession
    ordered = line_places(docs, min_chars).repartitionByRange(*PLACE).sortWithinPartitions(*PLACE)
    schema = "document long, copy long, line_no int, first_of_range int, border array<long>"
    found = materialized(ordered.mapInArrow(_later_holders, schema), "repeated-lines")
    borders = found.filter(F.col("border").isNotNull()).select("first_of_range", "border").collect()
    continued = spark.createDataFrame([(r,) for r in continued_ranges([tuple(b) for b in borders])], "first_of_range int")
    lines = found.filter(F.col("border").isNull())
    settled = lines.filter(F.col("first_of_range").isNull())
    opened = lines.join(F.broadcast(continued), "first_of_range", "left_semi")
    return settled.select("document", "copy", "line_no").unionByName(opened.select("document", "copy", "line_no"))


@F.arrow_udf(BinaryType())
def _bitmap(n_lines: pa.Array, dropped: pa.Array) -> pa.Array:
    out = []
    for n, places in zip(n_lines.to_pylist(), dropped, strict=True):
        keep = np.ones(n, bool)
        if places.is_valid:
            keep[places.values.to_numpy()] = False
        out.append(zlib.compress(np.packbits(keep).tobytes()))
    return pa.array(out, pa.binary())


@F.arrow_udf(StringType())
def kept_lines(text: pa.Array, keep: pa.Array) -> pa.Array:
    """The lines of a text that its bitmap keeps; null where either is null."""
    out = []
    for one, bits in zip(text, keep, strict=True):
        if not (one.is_valid and bits.is_valid):
            out.append(None)
            continue
        lines = one.as_py().split("\n")
        marks = np.unpackbits(np.frombuffer(zlib.decompress(bits.as_py()), np.uint8), count=len(lines))
        out.append("\n".join(line for line, mark in zip(lines, marks.tolist(), strict=True) if mark))
    return pa.array(out, pa.string())


def keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per document: ``document``, ``copy``, ``n_lines``, ``n_dropped`` and ``keep``, the
    compressed bitmap of its lines, first line in the highest bit.

    A null or empty text is one empty line. Rows without a ``doc_id`` count as one document before
    all others. Rows that share a ``doc_id`` count as one document too, with a bitmap for each
    different text; ``copy`` is the hash of the text.
    """
    text = F.coalesce("text", F.lit(""))
    n_lines = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1
    documents = docs.select(*_identity(), n_lines.alias("n_lines")).groupBy("document", "copy").agg(F.max("n_lines").alias("n_lines"))
    dropped = repeated_lines(docs, min_chars).groupBy("document", "copy").agg(F.collect_set("line_no").alias("places"))
    found = documents.join(dropped, ["document", "copy"], "left")
    n_dropped = F.coalesce(F.size("places"), F.lit(0))
    return found.select("document", "copy", "n_lines", n_dropped.alias("n_dropped"), _bitmap("n_lines", "places").alias("keep"))


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id``, ``n_lines``, ``n_dropped`` and ``kept``, the text without the dropped lines."""
    marked = docs.select("doc_id", "text", *_identity()).join(keep_bitmaps(docs, min_chars), ["document", "copy"])
    changed = F.col("n_dropped") > 0
    kept = F.when(changed, kept_lines(F.when(changed, F.col("text")), "keep")).otherwise(F.coalesce("text", F.lit("")))
    return marked.select("doc_id", "n_lines", "n_dropped", kept.alias("kept"))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document, and the digest of what is left of its text."""
    return without_repeated_lines(scan(spark, data_dir, "documents")).select(
        "doc_id", F.col("n_lines").cast("long"), F.col("n_dropped").cast("long"),
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"),
    )
