"""Byte-level BPE from a rank file: encode documents to token ids and decode them.

A text is split into words by the vocabulary's pattern and each word is encoded alone.
The distinct frequent words of the corpus are encoded first, on Spark: higher-order
functions fold the ranked merges over each word's bytes, and look ranks up in a literal
map. Their ids are sent to every task. Words outside that list are encoded where they
stand, with the same ranks.
"""

from __future__ import annotations

import base64
import binascii
import json
import os
from collections import Counter
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlytics.llm import arrow_text as at
from prodlytics.sources.tables import table_path

# How the text of the rank files' vocabularies is split.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"

FREQUENT_WORDS = 20_000  # encoded ahead of the documents
SEEN_IN_TASK = 8  # a task reports words that it has met this often
LONGEST_WORD = 64  # bytes of the longest word encoded ahead
CACHED_WORDS = 100_000  # other words that a worker remembers
PLAN_TEXT = 10_000  # characters kept of the plan that holds the rank map

_MAP_PARTS = 1 << 14
_NO_RANK = 1 << 30

ENCODED = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])
DECODED = T.StructType([T.StructField("bytes", T.BinaryType())])


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte string to rank, from a file of base64 text and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}


def _rank_of(ranks: dict[bytes, int]):
    """Column function: rank of a piece (hex digits), from a literal map cut in small parts."""
    parts: list[dict[str, int]] = [{} for _ in range(_MAP_PARTS)]
    for piece, rank in ranks.items():
        text = piece.hex().upper()
        parts[binascii.crc32(text.encode()) % _MAP_PARTS][text] = rank
    literal = F.from_json(F.lit(json.dumps(parts)), "array<map<string,int>>")
    return lambda piece: F.try_element_at(
        F.get(literal, (F.crc32(piece.cast("binary")) % _MAP_PARTS).cast("int")), piece)


def encode_words(words: DataFrame, ranks: dict[bytes, int], word: str = "word") -> DataFrame:
    """``words`` with a column ``ids``: the token ids of each word, an array of integers.

    Starts from single bytes and merges, as often as a word has bytes, the neighbouring
    pair whose joined bytes have the lowest rank. An empty or null word has null ids.
    """
    rank_of = _rank_of(ranks)
    digits = F.hex(F.col(word).cast("binary"))
    n = (F.length(digits) / 2).cast("int")
    far = F.lit(_NO_RANK)

    def merge(pieces, _):
        pairs = F.transform(F.slice(pieces, 2, far), lambda after, i: F.struct(
            F.coalesce(rank_of(F.concat(F.get(pieces, i), after)), far).alias("rank"), i.alias("i")))
        # A one-element array names the best pair, so that it is looked for once.
        return F.get(F.transform(F.array(F.array_min(pairs)), lambda best: F.when(
            best["rank"] < far, F.concat(
                F.slice(pieces, 1, best["i"]),
                F.array(F.concat(F.get(pieces, best["i"]), F.get(pieces, best["i"] + 1))),
                F.slice(pieces, best["i"] + 3, far))).otherwise(pieces)), F.lit(0))

    pieces = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.substring(digits, i * 2 + 1, F.lit(2)))
    folded = F.aggregate(F.sequence(F.lit(1), n), pieces, merge)
    return words.withColumn("ids", F.when(n > 0, F.transform(folded, rank_of)))


class Vocabulary:
    """Ranks and the words encoded so far; each worker builds its own encoder once."""

    def __init__(self, ranks: dict[bytes, int], pattern: str, known: dict[str, bytes]):
        self.ranks, self.pattern, self.known = ranks, pattern, known

    @cached_property
    def split(self):
        white = self.pattern.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}")
        return regex.compile(white).findall

    @cached_property
    def encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("ranks", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def pieces(self) -> dict[int, bytes]:
        return {rank: piece for piece, rank in self.ranks.items()}

    @cached_property
    def cache(self) -> dict[str, bytes]:
        return dict(self.known)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        words = self.split(text)
        cache = self.cache
        try:
            return b"".join([cache[w] for w in words])
        except KeyError:
            if len(cache) > len(self.known) + CACHED_WORDS:
                cache.clear()
                cache.update(self.known)
            for w in set(words).difference(cache):
                cache[w] = np.array(self.encoder.encode_ordinary(w), "<u4").tobytes()
            return b"".join([cache[w] for w in words])

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.pieces.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def frequent_words(docs: DataFrame, pattern: str = PATTERN, text: str = "text",
                   n: int = FREQUENT_WORDS) -> DataFrame:
    """The ``n`` words worth encoding ahead, as ``word``; the choice affects speed alone."""
    def count(batches):
        split, seen = Vocabulary({}, pattern, {}).split, Counter()
        def report():
            often = [(w, c) for w, c in seen.items() if c >= SEEN_IN_TASK and len(w.encode()) <= LONGEST_WORD]
            seen.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in often], pa.string()), pa.array([c for _, c in often], pa.int64())],
                ["word", "n"])
        for batch in batches:
            for value in batch.column(0):
                seen.update(split(value.as_py() or ""))
                if len(seen) > CACHED_WORDS:
                    yield report()
        yield report()
    return (docs.select(text).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(n).select("word"))


def vocabulary(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN,
               text: str = "text") -> Vocabulary:
    """A vocabulary that already knows the frequent words of ``docs``."""
    spark = docs.sparkSession
    words = frequent_words(docs, pattern, text).repartition(spark.sparkContext.defaultParallelism)
    # Spark keeps the text of every plan it has run; with the map spelled out that is 14 MB each.
    setting = "spark.sql.maxPlanStringLength"
    before = spark.conf.get(setting)
    spark.conf.set(setting, PLAN_TEXT)
    try:
        known = encode_words(words, ranks).toArrow()
    finally:
        spark.conf.set(setting, before)
    return Vocabulary(ranks, pattern, {
        w.as_py(): i.values.to_numpy().astype("<u4").tobytes() for w, i in zip(known["word"], known["ids"])})


def encode_documents(docs: DataFrame, words: Vocabulary, text: str = "text",
                     keep: list[str] | None = None, name: str = "tokens") -> DataFrame:
    """``docs`` with a struct column ``name``: ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Null and empty texts have no
    tokens. Rows are encoded one by one and other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def start():
        encode = shared.value.encode

        def run(texts: pa.Array) -> pa.StructArray:
            ids = [encode(t.as_py() or "") for t in texts]
            return pa.StructArray.from_arrays(
                [pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())], ENCODED.names)
        return run
    return at.annotate(docs, text, ENCODED, start, at.free_name(docs, name), keep)


def decode_documents(docs: DataFrame, words: Vocabulary, ids: str = "ids",
                     keep: list[str] | None = None, name: str = "decoded") -> DataFrame:
    """``docs`` with a struct column ``name`` whose ``bytes`` are the tokens' joined pieces."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def start():
        decode = shared.value.decode
        return lambda column: pa.StructArray.from_arrays(
            [pa.array([decode(i.as_py() or b"") for i in column], pa.binary())], DECODED.names)
    return at.annotate(docs, ids, DECODED, start, at.free_name(docs, name), keep)


def token_round_trip(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count and digests of every document's ids and of the text decoded from them."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / RANK_FILE
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    words = vocabulary(docs, read_ranks(str(path)))
    tokens = encode_documents(docs, words, keep=["doc_id"]).select("doc_id", "tokens.*")
    return decode_documents(tokens, words).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded.bytes"), 256).alias("decoded_sha256"))
