"""Alignment of two tokenizers' tokens over the same text.

Models with different vocabularies can be compared, or one distilled into the other, when it is
known which tokens cover the same bytes. Each text is encoded by a byte-level merge vocabulary
(A) and by a SentencePiece vocabulary (B). The tokens of both are sorted by their start, and a
running maximum of their ends gives the places where tokens of A and of B end together; these
cut the tokens into groups. Inside a group every A and B token whose bytes overlap are linked.

How often an A and a B token are linked over all texts tells which is the usual counterpart of a
token. Those counts are looked up per text in two parts. Pairs with at least one part in
``FREQUENT_PARTS`` of all links number no more than that, whatever the input, so they are sent to
every executor; all other pairs are rare, so joining them by shuffle meets no hot key.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.sentencepiece_codec import read_model
from cartwheel.llm.tables import scan, slices
from cartwheel.session import materialized

#: How byte-level vocabularies of this family cut a text before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs holding at least one such part of all links are looked up in memory: 500,000 at most,
#: of 20 bytes each.
FREQUENT_PARTS = 500_000
#: Characters of text aligned at once; an Arrow batch may hold many more.
SLICE_CHARS = 1_000_000
#: A pair of token ids in one number: the A id times this, plus the B id.
PAIR = 1 << 20

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"
)


class Vocabularies:
    """Both encoders, with the bytes and the printed id of each of their tokens."""

    def __init__(self, byte_vocab: bytes, piece_model: bytes):
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        spec = json.loads(byte_vocab)
        special = {t["content"] for t in spec["added_tokens"]}
        entries = {t: i for t, i in spec["model"]["vocab"].items() if t not in special}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in entries.items()}
        self.a = tiktoken.Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.a_bytes[i] = token
        pieces = [(self.b.id_to_piece(i), self.b.is_byte(i)) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if byte else p.replace("▁", " ").encode() for p, byte in pieces]
        self.sizes = [np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes)]
        # printed ids followed by the sign between tokens of a side, between sides, or between groups
        self.printed = [np.array([f"{i}{sign}" for sign in ",|;" for i in range(len(side))], object) for side in (self.a_bytes, self.b_bytes)]

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """The ids of each text by both; none where the tokens do not spell a space and the text."""
        out = []
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            a = self.a.encode_ordinary(" " + text) if text else []
            spelled = b" " + text.encode()
            same = b"".join(map(self.a_bytes.__getitem__, a)) == spelled == b"".join(map(self.b_bytes.__getitem__, b))
            out.append((a, b) if same else ([], []))
        return out


@functools.lru_cache(maxsize=2)
def _vocabularies(byte_vocab: bytes, piece_model: bytes) -> Vocabularies:
    return Vocabularies(byte_vocab, piece_model)


def align(a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The group of each A and of each B token, and the linked places in A and in B.

    Both sides cover the same bytes without gaps, so only the byte sizes of their tokens matter.
    Sorted by start, each stretch between two neighbouring starts lies in one A and one B token,
    which is one link.
    """
    if not len(a_sizes):
        none = np.zeros(0, np.int64)
        return none, none, none, none
    ends = np.concatenate([np.cumsum(a_sizes), np.cumsum(b_sizes)])
    starts = ends - np.concatenate([a_sizes, b_sizes])
    order = np.lexsort((starts,))
    starts, of_a = starts[order], order < len(a_sizes)
    reach = np.maximum.accumulate(ends[order])
    breaks = np.concatenate([[True], starts[1:] >= reach[:-1]])
    group = np.cumsum(breaks) - 1
    last = np.concatenate([starts[1:] > starts[:-1], [True]])
    return group[of_a], group[~of_a], np.cumsum(of_a)[last] - 1, np.cumsum(~of_a)[last] - 1


def _printed_groups(tables: list[np.ndarray], ids: list[np.ndarray], groups: list[np.ndarray]) -> np.ndarray:
    """The printed tokens in the order ``a1,a2|b1;a3|b2``, each with the sign that follows it."""
    (a, b), (a_group, b_group) = ids, groups
    n_groups = a_group[-1] + 1
    out = np.empty(len(a) + len(b), object)
    per_group = [np.bincount(g, minlength=n_groups) for g in groups]
    earlier = [np.cumsum(n) - n for n in per_group]
    for side, places in ((0, np.arange(len(a)) + earlier[1][a_group]), (1, np.arange(len(b)) + (earlier[0] + per_group[0])[b_group])):
        g = groups[side]
        closes = np.concatenate([g[1:] > g[:-1], [True]])
        out[places] = tables[side][ids[side] + closes * (side + 1) * (len(tables[side]) // 3)]
    return out


def _align_texts(vocabularies: Vocabularies, doc_ids: list, texts: list[str]) -> pa.RecordBatch:
    """One row of ``ALIGNED`` per text; its links are counted per pair of ids."""
    encoded = vocabularies.encode(texts)
    counts = [np.array([len(e[side]) for e in encoded]) for side in (0, 1)]
    ids = [np.fromiter(chain.from_iterable(e[side] for e in encoded), np.int64, counts[side].sum()) for side in (0, 1)]
    a_group, b_group, a_at, b_at = align(*(size[i] for size, i in zip(vocabularies.sizes, ids, strict=True)))
    docs = np.repeat(np.arange(len(texts)), counts[0])
    a_ends, b_ends = np.cumsum(counts[0]), np.cumsum(counts[1])
    digests = [""] * len(texts)
    n_groups = np.zeros(len(texts), np.int64)
    if len(docs):
        printed = _printed_groups(vocabularies.printed, ids, [a_group, b_group])
        for k, (start, end) in enumerate(pairwise([0, *(a_ends + b_ends).tolist()])):
            if end > start:
                digests[k] = hashlib.sha256("".join(printed[start:end].tolist())[:-1].encode()).hexdigest()
        n_groups = np.bincount(docs[np.concatenate([[True], a_group[1:] > a_group[:-1]])], minlength=len(texts))
    link_doc = docs[a_at]
    keys, times = np.unique((link_doc * PAIR + ids[0][a_at]) * PAIR + ids[1][b_at], return_counts=True)
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * PAIR * PAIR)
    columns = [
        pa.array(doc_ids, pa.int64()), pa.array(counts[0]), pa.array(counts[1]), pa.array(n_groups),
        pa.array(np.bincount(link_doc, minlength=len(texts))), pa.array(digests),
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(keys % (PAIR * PAIR))),
        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(times, pa.int32())),
    ]
    return pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in ALIGNED.split(", ")])


def aligned(docs: DataFrame, byte_vocab: bytes, piece_model: bytes) -> DataFrame:
    """The columns of ``ALIGNED`` for every row of ``docs``: token, group and link counts, the
    digest of its groups, and its linked pairs with the times each occurs in the text."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _vocabularies(byte_vocab, piece_model)
        for batch in rows:
            for start, end in slices(np.cumsum(batch.column("size").to_numpy()), SLICE_CHARS):
                part = batch.slice(start, end - start)
                yield _align_texts(vocabularies, part.column("doc_id").to_pylist(), part.column("text").to_pylist())

    text = F.coalesce("text", F.lit(""))
    used = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.length(text).cast("long").alias("size"))
    return used.mapInArrow(batches, ALIGNED)


def pair_counts(links: DataFrame) -> DataFrame:
    """Per linked pair of ids: ``linked``, how many links hold it, and ``best``, whether no other
    A token is linked more often with its B token."""
    counts = links.groupBy("pair").agg(F.sum("times").alias("linked"))
    # one B token meets each token of A's vocabulary once at most
    highest = F.max("linked").over(Window.partitionBy(F.col("pair") % PAIR))
    return counts.select("pair", "linked", (F.col("linked") == highest).cast("int").alias("best"))


def token_links(docs: DataFrame, byte_vocab: bytes, piece_model: bytes, frequent_parts: int = FREQUENT_PARTS) -> DataFrame:
    """Per row of ``docs``: its counts, ``n_best`` (links to the usual counterpart of their B
    token) and ``count_sum`` (over its links, how many links of all texts hold the same pair).

    Null and empty texts, and texts whose tokens do not spell them exactly, have no tokens and
    zeros. Repeated rows each count and each get a row.
    """
    rows = materialized(aligned(docs, byte_vocab, piece_model).withColumn("row", F.monotonically_increasing_id()), "aligned")
    pairs = F.explode(F.arrays_zip("pairs", "times")).alias("p")
    links = rows.select("row", pairs).select("row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    counts = materialized(pair_counts(links), "pair-counts")
    total = counts.agg(F.sum("linked")).first()[0] or 0
    is_frequent = F.col("linked") * F.lit(frequent_parts) >= F.lit(total)
    frequent = F.broadcast(counts.filter(is_frequent))

    def per_row(found: DataFrame) -> DataFrame:
        sums = [F.sum(F.col("times") * F.col(c)).alias(c) for c in ("linked", "best")]
        return found.groupBy("row").agg(*sums)

    rare = links.join(frequent, "pair", "left_anti").join(counts.filter(~is_frequent), "pair")
    sums = per_row(links.join(frequent, "pair")).unionByName(per_row(rare)).groupBy("row").agg(
        F.sum("best").alias("n_best"), F.sum("linked").alias("count_sum")
    )
    return rows.drop("pairs", "times").join(sums, "row", "left").drop("row").fillna(0, ["n_best", "count_sum"])


def read_byte_vocabulary(path: str | None = None) -> bytes:
    """The bytes of a byte-level vocabulary, by default the 50k one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as file:
        return file.read()


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token, group and link counts of every document under the two default vocabularies."""
    out = token_links(scan(spark, data_dir, "documents"), read_byte_vocabulary(), read_model())
    return out.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
