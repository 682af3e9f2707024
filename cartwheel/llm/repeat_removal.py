"""Removal of passages that occur earlier: every byte of a repeated 100-byte string.

Each 100-byte window has an anchor, the short string with the smallest hash inside it, so
equal windows have equal anchors wherever they stand. Anchors are first counted as bare hash
values. Those seen once rule out most of the text, by a bit array of a fixed size. The windows
around the others are compared in order of their documents, and all but the first of equal ones
are removed, also where they overlap. Only the bytes on both sides of an anchor move, since the
anchor itself is known to be equal. Windows around an anchor that very many texts hold are spread
by their own hash, so that no task needs to remember them all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.bit_filters import bit_filter, in_filter, unpacked
from cartwheel.llm.tables import broadcast_if_small, scan
from cartwheel.session import materialized

#: Bytes of a repeated string, and of an anchor within it.
LENGTH, ANCHOR = 100, 40
#: Occurrences of an anchor up to which one task compares all windows around it.
FREQUENT = 50_000
#: Places in a text that are handled at once.
BLOCK = 1 << 16
#: Bits by which anchors are counted, and bits of the filter of repeated ones (64 MB), as powers of two.
COUNT_BITS, FILTER_BITS = 40, 29

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def hashes(data: np.ndarray, length: int) -> np.ndarray:
    """A hash of every string of ``length`` bytes in ``data``."""
    if len(data) > len(_powers[0]):
        for i, base in enumerate((_BASE, _INVERSE)):
            factors = np.full(2 * len(data), base, np.uint64)
            factors[0] = 1
            _powers[i] = np.cumprod(factors, dtype=np.uint64)
    n = len(data) - length + 1
    if n < 1:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers[0][: len(data)], out=sums[1:])
    out = (sums[length:] - sums[:n]) * _powers[1][:n]
    out ^= out >> np.uint64(32)
    out *= _CODES[7] | np.uint64(1)
    out ^= out >> np.uint64(29)
    return out


def anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all windows of ``data``: their hashes, places, and first and last window.

    A long text is taken in blocks, so it needs no more memory than a short one. An anchor whose
    windows lie on both sides of a border is listed for each side.
    """
    width, found = LENGTH - ANCHOR + 1, []
    for at in range(0, len(data) - LENGTH + 1, BLOCK - width + 1):
        value = hashes(data[at : at + BLOCK + ANCHOR - 1], ANCHOR)
        # the place stands in the low bits, so the leftmost of equal hashes is the smallest
        low = value // np.uint64(BLOCK) * np.uint64(BLOCK) + np.arange(len(value), dtype=np.uint64)
        reach = 1
        while reach < width:  # the smallest of ever wider stretches
            step = min(reach, width - reach)
            low = np.minimum(low[:-step], low[step:])
            reach += step
        place = (low % np.uint64(BLOCK)).astype(np.int64)
        first = np.flatnonzero(np.diff(place, prepend=-1))
        last = np.append(first[1:], len(place)) - 1
        found.append((value[place[first]], place[first] + at, first + at, last + at))
    if not found:
        return (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
    return found[0] if len(found) == 1 else tuple(map(np.concatenate, zip(*found, strict=True)))


def _bytes(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(t or b"", np.uint8) for t in batch.column("text").cast(pa.large_binary()).to_pylist()]


def _find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            codes = np.concatenate([anchors(d)[0] for d in _bytes(batch.slice(at, 500))])
            yield pa.RecordBatch.from_arrays([pa.array((codes & np.uint64((1 << COUNT_BITS) - 1)).view(np.int64))], names=["anchor"])


def _cut_contexts(wanted: Broadcast, unwanted: Broadcast | None) -> Callable:
    """Cuts out what surrounds each anchor that is in the filter ``wanted`` and not in ``unwanted``.

    A context holds the bytes of all windows of an anchor but for the anchor itself, which starts
    after the first ``before`` bytes; ``start`` is the place of the first window in the text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits, others = unpacked(wanted), None if unwanted is None else unpacked(unwanted)
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                rows, codes, starts, befores, texts = [], [], [], [], []
                for i, data in enumerate(_bytes(part)):
                    code, place, first, last = anchors(data)
                    keep = in_filter(hits, code.view(np.int64))
                    if others is not None:
                        keep &= ~in_filter(others, code.view(np.int64))
                    text = data.tobytes()
                    places = zip(first[keep].tolist(), place[keep].tolist(), last[keep].tolist(), strict=True)
                    texts += [text[a:p] + text[p + ANCHOR : b + LENGTH] for a, p, b in places]
                    rows += [i] * int(keep.sum())
                    codes.append(code[keep])
                    starts.append(first[keep])
                    befores.append(place[keep] - first[keep])
                keys = [part.column(c).take(pa.array(rows, pa.int64())) for c in ("doc_id", "text_hash")]
                numbers = [np.concatenate(codes).view(np.int64), np.concatenate(starts).astype(np.int64), np.concatenate(befores).astype(np.int32)]
                yield pa.RecordBatch.from_arrays([*keys, *map(pa.array, numbers), pa.array(texts, pa.binary())], names=["doc_id", "text_hash", "anchor", "start", "before", "context"])

    return cut


def _windows_in(contexts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All windows of some contexts: the context of each, its place there, and its hash.

    Windows of one anchor are equal if they have the same bytes on both sides of it, cut at the
    same place.
    """
    texts = contexts.column("context").to_pylist()
    sizes = np.array([len(t) for t in texts])
    counts = sizes - (LENGTH - ANCHOR) + 1
    rows = np.repeat(np.arange(len(texts)), counts)
    inside = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    codes = hashes(np.frombuffer(b"".join(texts), np.uint8), LENGTH - ANCHOR)[np.repeat(np.cumsum(sizes) - sizes, counts) + inside]
    return rows, inside, codes ^ _CODES[contexts.column("before").to_numpy()[rows] - inside]


def _cut_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1000):
            part = batch.slice(at, 1000)
            rows, inside, codes = _windows_in(part)
            keys = [part.column(c).take(pa.array(rows)) for c in ("doc_id", "text_hash", "anchor")]
            values = [pa.array(codes.view(np.int64)), pa.array(part.column("start").to_numpy()[rows] + inside)]
            yield pa.RecordBatch.from_arrays([*keys, *values], names=["doc_id", "text_hash", "anchor", "code", "start"])


def _later_frequent(contexts: DataFrame) -> DataFrame:
    """Windows around frequent anchors that equal an earlier one; no task holds all of an anchor."""
    windows = contexts.mapInArrow(_cut_windows, "doc_id long, text_hash long, anchor long, code long, start long")
    place = F.struct("doc_id", "text_hash", "start")
    first = windows.groupBy("anchor", "code").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    first = broadcast_if_small(materialized(first, "first-windows"))
    later = windows.join(first, ["anchor", "code"]).filter(~place.eqNullSafe(F.col("first")))
    return later.select("doc_id", "text_hash", "start", (F.col("start") + LENGTH).alias("end"))


def _later_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows equal to an earlier one; rows come ordered by anchor, document and place."""
    seen, current = np.empty(0, np.uint64), None
    for batch in batches:
        if not len(batch):
            continue
        rows, inside, codes = _windows_in(batch)
        anchor = batch.column("anchor").to_numpy()
        later = np.ones(len(codes), bool)
        later[np.unique(codes, return_index=True)[1]] = False
        if anchor[0] == current:
            later |= np.isin(codes, seen)
        own = np.unique(codes[(anchor == anchor[-1])[rows]])
        seen = np.union1d(seen, own) if anchor[-1] == current else own
        current = anchor[-1]
        # runs of windows in one context become one span
        at = np.flatnonzero(later)
        new = np.flatnonzero((np.diff(at, prepend=-2) > 1) | (np.diff(rows[at], prepend=-1) > 0))
        if not len(new):
            continue
        ends = np.append(new[1:], len(at)) - 1
        row = pa.array(rows[at[new]])
        base = batch.column("start").to_numpy()[rows[at[new]]]
        spans = [pa.array(base + inside[at[new]]), pa.array(base + inside[at[ends]] + LENGTH)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(row), batch.column("text_hash").take(row), *spans], names=["doc_id", "text_hash", "start", "end"])


def _merge_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the spans of each text that overlap or touch."""
    for batch in batches:
        spans = batch.column("spans")
        rows = np.repeat(np.arange(len(batch)), np.diff(spans.offsets.to_numpy())) << 40
        starts, ends = (spans.flatten().field(i).to_numpy() + rows for i in (0, 1))
        order = np.argsort(starts)
        starts, ends = starts[order], np.maximum.accumulate(ends[order])
        first = np.flatnonzero(np.append(True, starts[1:] > ends[:-1])[: len(starts)])
        last = np.append(first[1:], len(starts))[: len(first)] - 1
        sizes = np.bincount(starts[first] >> 40, minlength=len(batch))
        fields = [pa.array(v & ((1 << 40) - 1)) for v in (starts[first], ends[last])]
        offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
        merged = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(fields, names=["start", "end"]))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), merged], names=["doc_id", "text_hash", "spans"])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (batch.slice(at, 500) for batch in batches for at in range(0, len(batch), 500)):
        texts = [d.tobytes() for d in _bytes(part)]
        spans = [[(s["start"], s["end"]) for s in found or ()] for found in part.column("spans").to_pylist()]
        # of rows with the same key and text only the first keeps what is new in it
        again = part.column("again").to_pylist()
        spans = [[(0, len(t))] if a and len(t) >= LENGTH else s for t, s, a in zip(texts, spans, again, strict=True)]
        kept = [b"".join(t[a:b] for a, b in zip([0, *(e for _, e in s)], [*(b for b, _ in s), len(t)], strict=True)) for t, s in zip(texts, spans, strict=True)]
        numbers = [[len(t) for t in texts], [len(t) - len(k) for t, k in zip(texts, kept, strict=True)], [len(s) for s in spans]]
        columns = [part.column("doc_id"), *(pa.array(n, pa.int64()) for n in numbers), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_repeats(docs: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (removed runs) and the ``kept`` bytes.

    Documents count in order of doc_id, null first, and rows with the same doc_id in order of
    a hash of their text. Null texts are empty, and texts under 100 bytes stay whole.
    """
    key = ["doc_id", "text_hash"]
    docs = docs.select("doc_id", "text")
    # only rows that share their doc_id with others need the hash of their text to tell them apart
    shared = broadcast_if_small(materialized(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-keys"))
    same_id = F.col("d.doc_id").eqNullSafe(F.col("w.doc_id"))
    alone, others = (docs.alias("d").join(shared.alias("w"), same_id, how) for how in ("left_anti", "left_semi"))
    again = F.row_number().over(Window.partitionBy(*key).orderBy(F.lit(0))) > 1
    alone = alone.withColumns({"text_hash": F.lit(0).cast("long"), "again": F.lit(False)})
    docs = alone.unionByName(others.withColumn("text_hash", F.xxhash64("text")).withColumn("again", again))
    unique = docs.filter("not again").drop("again")

    counts = unique.mapInArrow(_find_anchors, "anchor long").groupBy("anchor").count().filter("count > 1")
    counts = materialized(counts, "repeated-anchors")
    repeated = bit_filter(counts.select("anchor"), FILTER_BITS)
    frequent_ones = counts.filter(F.col("count") > frequent).select("anchor")
    many = None if frequent_ones.isEmpty() else bit_filter(frequent_ones, FILTER_BITS)

    schema = "doc_id long, text_hash long, anchor long, start long, before int, context binary"
    contexts = unique.mapInArrow(_cut_contexts(repeated, many), schema)
    ordered = contexts.repartition("anchor").sortWithinPartitions("anchor", "doc_id", "text_hash", "start")
    spans = ordered.mapInArrow(_later_windows, "doc_id long, text_hash long, start long, end long")
    if many is not None:
        spans = spans.unionByName(_later_frequent(unique.mapInArrow(_cut_contexts(many, None), schema)))
    spans = spans.groupBy(*key).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    merged = spans.mapInArrow(_merge_spans, "doc_id long, text_hash long, spans array<struct<start: long, end: long>>")
    merged = broadcast_if_small(materialized(merged, "repeat-spans"))
    same = same_id & (F.col("d.text_hash") == F.col("w.text_hash"))
    rows = docs.alias("d").join(merged.alias("w"), same, "left").select("d.*", "w.spans")
    return rows.mapInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def run_repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without repeated passages, as counts and a digest."""
    out = without_repeats(scan(spark, data_dir, "documents"))
    return out.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
