"""Token ids of a corpus in files compressed by Re-Pair, with random access.

Documents are written in the order of their ids and cut into shards. In each shard the
most frequent neighbouring ids are replaced by new symbols again and again. A shard
stores its rules, how many ids every symbol expands to, and how many symbols each
document has. So one document is decoded from its own symbols alone, and the file says
where its ids begin without expanding anything.

A file is a Parquet table with one row for each shard.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlytics.llm import arrow_text as at
from prodlytics.llm.library_tokens import PieceEncoder, gather
from prodlytics.session import work_path
from prodlytics.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0  # closes every document
SHARD_TOKENS = 1 << 20
ROUNDS = 4  # times that a shard's frequent pairs are replaced
RULES = 3800  # new symbols in a round; with a vocabulary of 50,257 all fit in 16 bits
LEAST = 24  # occurrences that a pair needs

SHARD = ("part int, first_token long, n_tokens long, first_doc long, last_doc long, doc_ids array<long>, "
         "doc_symbols binary, rules binary, lengths binary, symbols binary")
ARROW_SHARD = pa.schema([
    ("part", pa.int32()), *((c, pa.int64()) for c in ("first_token", "n_tokens", "first_doc", "last_doc")),
    ("doc_ids", pa.list_(pa.int64())),
    *((c, pa.binary()) for c in ("doc_symbols", "rules", "lengths", "symbols"))])


def compress(ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs within documents of ``sizes`` ids.

    Returns the symbols left, the symbols of each document, and the rules: pairs of
    symbols. The first rule makes the symbol after the greatest id, and so on up. Symbols
    stay below 2^16; a shard with greater ids is kept as it is, without rules.
    """
    top = int(ids.max(initial=0)) + 1
    room = (1 << 16) - top
    symbols, rules, new = ids.astype(np.uint32), [], top
    last = np.zeros(len(ids), bool)
    last[np.cumsum(sizes)[sizes > 0] - 1] = True
    for _ in range(ROUNDS if room > 0 else 0):
        pair = symbols[:-1] << np.uint32(16) | symbols[1:]
        within = ~last[:-1]
        ordered = np.sort(pair[within])
        # A frequent pair still stands LEAST - 1 places after its first one.
        often = ordered[LEAST - 1:] == ordered[:max(0, len(ordered) - LEAST + 1)]
        often[1:] &= ordered[1:len(often)] != ordered[:max(0, len(often) - 1)]
        keys = ordered[:len(often)][often]
        count = np.searchsorted(ordered, keys, "right") - np.searchsorted(ordered, keys)
        keys = keys[np.argsort(-count, kind="stable")[:min(RULES, room - len(rules))]]
        if not len(keys):
            break
        # Of pairs that share a slot the most frequent has it; the others wait for a later round.
        slot = lambda k: (k * np.uint32(0x9E3779B1)) >> np.uint32(16)
        # An empty slot names a pair that belongs to another one, so nothing matches there.
        table, owner = np.zeros(1 << 16, np.int64), np.full(1 << 16, keys[0])
        table[slot(keys)[::-1]], owner[slot(keys)[::-1]] = np.arange(len(keys))[::-1], keys[::-1]
        at_slot = slot(pair)
        here = np.flatnonzero((owner[at_slot] == pair) & within)
        # In a row of overlapping pairs every second one is replaced.
        begins = np.append(True, np.diff(here) != 1)
        row = here[begins][np.cumsum(begins) - 1] if len(here) else here
        here = here[(here - row) & 1 == 0]
        symbols[here] = new + table[at_slot[here]]
        keep = np.ones(len(symbols), bool)
        keep[here + 1] = False
        last[here] = last[here + 1]
        symbols, last = symbols[keep], last[keep]
        rules += np.column_stack([keys >> np.uint32(16), keys & np.uint32(0xFFFF)]).tolist()
        new = top + len(rules)
    left = np.zeros(len(sizes), np.int64)
    left[sizes > 0] = np.diff(np.append(-1, np.flatnonzero(last)))
    return symbols, left, np.array(rules, np.uint32).reshape(-1, 2)


def expansion_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """Ids that each new symbol stands for; symbols below ``first`` are ids."""
    out: list[int] = []
    for a, b in rules.tolist():
        out.append((out[a - first] if a >= first else 1) + (out[b - first] if b >= first else 1))
    return np.array(out, np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first: int) -> np.ndarray:
    """The ids that ``symbols`` stand for. Works for any part of a shard."""
    size = np.ones(len(symbols), np.int64)
    new = symbols >= first
    size[new] = lengths[symbols[new] - first]
    out = np.zeros(int(size.sum()), np.uint32)
    place = np.cumsum(size) - size
    while len(symbols):
        new = symbols >= first
        out[place[~new]] = symbols[~new]
        pair, place = rules[symbols[new] - first], place[new]
        left = np.ones(len(pair), np.int64)
        nested = pair[:, 0] >= first
        left[nested] = lengths[pair[nested, 0] - first]
        symbols, place = pair.T.ravel(), np.concatenate([place, place + left])
    return out


def _shard(part: int, first_token: int, docs: list, sizes: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
    first = int(ids.max(initial=0)) + 1
    symbols, left, rules = compress(ids, sizes)
    kind = np.uint16 if first + len(rules) <= 1 << 16 else np.uint32
    known = [d for d in docs if d is not None]
    head = np.array([first, np.dtype(kind).itemsize], np.uint32)
    row = {"part": part, "first_token": first_token, "n_tokens": len(ids),
           "first_doc": min(known, default=None), "last_doc": max(known, default=None), "doc_ids": docs,
           "doc_symbols": left.astype(np.uint32).tobytes(), "rules": head.tobytes() + rules.tobytes(),
           "lengths": expansion_lengths(rules, first).tobytes(), "symbols": symbols.astype(kind).tobytes()}
    return pa.RecordBatch.from_pylist([row], ARROW_SHARD)


def write_tokens(docs: DataFrame, tokenizer_json: str, path: str, doc_id: str = "doc_id",
                 text: str = "text") -> None:
    """Encode all documents and write their ids, each document closed by ``END_ID``.

    Documents stand in ascending order of their integer ids, those without one first. Null
    and empty texts have the closing id alone. Repeated rows are written as often as they occur.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceEncoder(tokenizer_json))

    def run(batches):
        from pyspark import TaskContext
        part, encoder = TaskContext.get().partitionId(), shared.value
        held, names, first, n = [], [], 0, 0

        def flush():
            sizes = np.concatenate([s for s, _ in held])
            return _shard(part, first, names, sizes, np.concatenate([i for _, i in held]))
        for batch in batches:
            for rows, data, offsets in at.text_blocks(batch.column(1)):
                ids, sizes = encoder.encode(data, offsets)
                held.append((sizes + 1, np.insert(ids, np.cumsum(sizes), END_ID)))
                names += batch.column(0)[rows].to_pylist()
                n += len(ids) + len(sizes)
                if n >= SHARD_TOKENS:
                    yield flush()
                    held, names, first, n = [], [], first + n, 0
        if held:
            yield flush()

    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), text).repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(run, SHARD).write.parquet(path))


def _read_shard(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]:
    head = np.frombuffer(row["rules"], np.uint32)
    symbols = np.frombuffer(row["symbols"], np.uint16 if head[1] == 2 else np.uint32).astype(np.uint32)
    return (symbols, np.frombuffer(row["doc_symbols"], np.uint32).astype(np.int64), head[2:].reshape(-1, 2),
            np.frombuffer(row["lengths"], np.uint32), int(head[0]))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` from token files.

    ``doc_ids`` picks documents: only shards that can hold them are read, and of their
    symbols only the documents' own are turned into ids. ``ids`` are little-endian unsigned 32-bit integers.
    """
    shards = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    if doc_ids is not None:
        shards = shards.where(F.exists(F.array(*map(F.lit, doc_ids)), lambda d: d.between(
            F.col("first_doc"), F.col("last_doc"))))
    wanted = None if doc_ids is None else set(doc_ids)

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                symbols, left, rules, lengths, first = _read_shard(row)
                ends = np.cumsum(left)
                length = np.append(np.ones(first, np.int64), lengths)
                expanded = expand(np.arange(len(length)), rules, lengths, first)
                place = np.cumsum(length) - length
                start = np.append(0, np.cumsum(length[symbols]))[np.append(0, ends)] + row["first_token"]
                names = row["doc_ids"]
                chosen = [k for k, d in enumerate(names) if wanted is None or d in wanted]
                for j in range(0, len(chosen), at.BATCH_ROWS):
                    some = chosen[j:j + at.BATCH_ROWS]
                    own = np.concatenate([symbols[ends[k] - left[k]:ends[k]] for k in some])
                    n = np.array([start[k + 1] - start[k] for k in some])
                    ids = pa.Array.from_buffers(pa.large_binary(), len(some), [
                        None, pa.py_buffer(np.append(0, np.cumsum(n)) * 4),
                        pa.py_buffer(gather(expanded, place[own], length[own]))])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["part"]] * len(some), pa.int32()), pa.array([names[k] for k in some], pa.int64()),
                         pa.array(start[some]), ids.cast(pa.binary())], ["part", "doc_id", "at", "ids"])
    made = shards.mapInArrow(run, "part int, doc_id long, at long, ids binary")
    return made.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("before") + F.col("at")).alias("start"), "ids")


def token_file_digests(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's ids begin in the token files, how many they are, their CRC."""
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    path = work_path(spark, "token-files")
    write_tokens(spark.read.parquet(table_path(base_dir, "documents")), tokenizer.read_text(), path)
    return read_tokens(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
