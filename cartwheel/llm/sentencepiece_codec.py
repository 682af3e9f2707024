"""SentencePiece encoding and decoding for merge-type vocabularies.

A text is encoded by keeping an agenda of adjacent symbol pairs that form a known piece and
merging the pair with the best score first, leftmost on ties, until none is left. Pieces
never span the start of a run of spaces nor a line break, so a text is cut there and each
distinct chunk is merged once per task. Every chunk merged anew is compared with the
sentencepiece library, a whole Arrow batch at a time.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import os
import re
from array import array
from collections.abc import Callable, Iterator
from math import inf

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import scan

SPACE = "▁"
#: A run of spaces with the word after it, a line break, or spaces before a line break.
CHUNK = re.compile(r" *[^ \n]+| +|\n")
#: The same for vocabularies without a piece that has one of these signs after a letter.
FINE_CHUNK = re.compile(r" *(?:[A-Za-zÀ-ɏ]+(?=[.,!#$%&*|])|[^ \n]+)| +|\n")
#: Bytes of merged chunks a task remembers before it starts afresh, and what each takes besides
#: its characters and ids.
REMEMBERED = 100_000_000
OVERHEAD = 200
#: Characters up to which a chunk's agenda is a plain list; longer ones use a heap.
SHORT = 40
#: Texts encoded at once; an Arrow batch may hold many more.
SLICE = 200


class Codec:
    """Encoder and decoder of one vocabulary, given as the bytes of its model file."""

    def __init__(self, model: bytes):
        self.library = lib = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(lib.vocab_size())
        special = [lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i) for i in ids]
        pieces = [lib.id_to_piece(i) for i in ids]
        self.raw = [b"" if special[i] else bytes([int(p[3:5], 16)]) if lib.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        plain = [i for i in ids if not special[i] and not lib.is_byte(i)]
        self.ids = {pieces[i].replace(SPACE, " "): i for i in plain}
        self.scores = {p: -lib.get_score(i) for p, i in self.ids.items() if len(p) > 1}
        self.bytes = {self.raw[i][0]: i for i in ids if lib.is_byte(i)}
        if any(" " in p.lstrip(" ") or "\n" in p for p in self.scores):
            raise ValueError("pieces of this vocabulary span words, so texts cannot be cut at spaces")
        self.chunk = CHUNK if any(re.search(r"[A-Za-zÀ-ɏ][.,!#$%&*|]", p) for p in self.scores) else FINE_CHUNK
        self.end = np.array([lib.eos_id()], np.int32).tobytes()
        self.seen: dict[str, bytes] = {}
        self.size = 0
        self.differing: set[str] = set()

    def merge(self, chunk: str) -> list[int]:
        """Ids of one chunk, by the agenda of adjacent pairs."""
        symbols, last, scores = list(chunk), len(chunk) - 1, self.scores
        if 0 < last < SHORT:
            # a list serves as agenda: one place per pair, infinite if it forms no piece
            find = scores.get
            agenda = [find(a + b, inf) for a, b in itertools.pairwise(chunk)]
            while agenda and (best := min(agenda)) < inf:
                i = agenda.index(best)
                symbols[i] += symbols.pop(i + 1)
                agenda.pop(i)
                if i < len(agenda):
                    agenda[i] = find(symbols[i] + symbols[i + 1], inf)
                if i:
                    agenda[i - 1] = find(symbols[i - 1] + symbols[i], inf)
        elif last > 0:
            before, after = list(range(-1, last)), list(range(1, last + 2))
            agenda = [(s, i, i + 1, 2) for i in range(last) if (s := scores.get(chunk[i : i + 2])) is not None]
            heapq.heapify(agenda)
            while agenda:
                _, left, right, size = heapq.heappop(agenda)
                a, b = symbols[left], symbols[right]
                if not a or not b or len(a) + len(b) != size:
                    continue
                joined, symbols[right] = a + b, ""
                symbols[left] = joined
                after[left] = end = after[right]
                if end <= last:
                    before[end] = left
                    if (s := scores.get(joined + symbols[end])) is not None:
                        heapq.heappush(agenda, (s, left, end, size + len(symbols[end])))
                if (start := before[left]) >= 0 and (s := scores.get(symbols[start] + joined)) is not None:
                    heapq.heappush(agenda, (s, start, left, size + len(symbols[start])))
        out: list[int] = []
        for s in symbols:
            if s:
                i = self.ids.get(s)
                out += (i,) if i is not None else [self.bytes[x] for x in s.encode()]
        return out

    def _library(self, chunks: list[str]) -> list[list[int]]:
        """The library's ids; a chunk that is not a space and more is encoded behind a line break."""
        after_space = [len(c) > 1 and c[0] == " " for c in chunks]
        found = self.library.encode([c[1:] if after else "\n" + c for c, after in zip(chunks, after_space, strict=True)], num_threads=1)
        return [ids if after else ids[2:] for ids, after in zip(found, after_space, strict=True)]

    def encode_batch(self, texts: list[str | None]) -> tuple[list[bytes], list[bool]]:
        """Per text: its ids with the end id, as int32 bytes, and whether the library agrees."""
        if self.size > REMEMBERED:
            self.forget()
        seen, new = self.seen, []
        chunked = [self.chunk.findall(" " + t.replace(SPACE, " ")) if t else [] for t in texts]
        for chunks in chunked:
            for c in chunks:
                if c not in seen:
                    seen[c] = ids = array("i", self.merge(c)).tobytes()
                    self.size += len(c) + len(ids) + OVERHEAD
                    new.append(c)
        for c, ids in zip(new, self._library(new), strict=True):
            if seen[c] != array("i", ids).tobytes():
                self.differing.add(c)
        encoded = [b"".join(map(seen.__getitem__, chunks)) + self.end for chunks in chunked]
        return encoded, [self.differing.isdisjoint(chunks) for chunks in chunked]

    def forget(self) -> None:
        """Give back the memory of all merged chunks."""
        self.seen.clear()
        self.differing.clear()
        self.size = 0

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, without the space that encoding puts in front."""
        return b"".join(map(self.raw.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


@functools.lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def codec_functions(model: bytes) -> tuple[Callable[[str], Column], Callable[[str], Column]]:
    """Column functions that encode a text column and decode a column of ids.

    Encoding gives ``struct<ids: array<int>, agrees: boolean>``; a null text counts as empty,
    which is the end id alone. Decoding null ids gives null.
    """

    def encoded(codec: Codec, texts: pa.Array) -> pa.Array:
        rows, agrees = [], []
        for at in range(0, len(texts), SLICE):
            ids, same = codec.encode_batch(texts.slice(at, SLICE).to_pylist())
            rows += ids
            agrees += same
        offsets = np.zeros(len(rows) + 1, np.int32)
        np.cumsum([len(r) // 4 for r in rows], out=offsets[1:])
        ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))
        return pa.StructArray.from_arrays([ids, pa.array(agrees, pa.bool_())], names=["ids", "agrees"])

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _codec(model)
        try:
            for texts in batches:
                yield encoded(codec, texts)
        finally:
            # Spark keeps the process for later tasks of any kind, which need its memory
            codec.forget()

    def decode(ids: pa.Array) -> pa.Array:
        codec, values = _codec(model), ids.values.to_numpy()
        spans = zip(itertools.pairwise(ids.offsets.to_pylist()), ids.is_valid().to_pylist(), strict=True)
        return pa.array([codec.decode(values[a:b].tolist()) if there else None for (a, b), there in spans], pa.string())

    return F.arrow_udf(encode, "struct<ids:array<int>,agrees:boolean>"), F.arrow_udf(decode, "string")


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file, by default the 32k merge vocabulary in ``TOKENIZER_DIR``.

    They travel with the tasks, so executors need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def tokenized(docs: DataFrame, model: bytes) -> DataFrame:
    """``docs`` with ``ids``, ``agrees`` (the library gives the same ids) and ``decoded``."""
    encode, decode = codec_functions(model)
    out = docs.withColumn("encoded", encode("text"))
    out = out.select(*docs.columns, F.col("encoded.ids").alias("ids"), F.col("encoded.agrees").alias("agrees"))
    return out.withColumn("decoded", decode("ids"))


def run_sentencepiece_codec(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per document."""
    docs = scan(spark, data_dir, "documents").select("doc_id", "text")
    return tokenized(docs, read_model(model_path)).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.col("agrees").alias("library_agrees"),
    )
