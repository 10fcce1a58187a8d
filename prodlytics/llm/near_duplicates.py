"""Near-duplicate documents by HyperMinHash, confirmed on the full shingle sets.

A document is the set of its distinct shingles of five words. Its sketch has 256
buckets. Each bucket keeps the smallest of its own hashes of the shingles, compressed
to the number of leading zeros and the ten bits after them: 16 bits whatever the size of
the set. Bands of a few buckets find documents to compare. Their estimated similarity,
corrected for compressed values that agree by chance, decides what is worth confirming
on the sets themselves.

Documents with equal sets are one node. In a group of similar nodes only the edges of a
spanning forest are confirmed first, so a group of n documents costs n confirmations.
A second round takes the groups that still fall into several components, and there
confirms every pair from different components that is not clearly dissimilar. So no link
that could join two components is left out.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.llm import arrow_text as at
from prodlytics.llm.components import (by_cell, connected_components, fixed_rows, merged_components,
                                       shared_cells, stored)
from prodlytics.sources.tables import table_path

SHINGLE = 5
BUCKETS = 256
MANTISSA = 10
PERCENT = 85  # linked: 100 * shared shingles >= PERCENT * all shingles of both
MISSED = 1e-4  # chance that two sets of just that similarity share no band

_rng = np.random.default_rng(71)
_XOR = _rng.integers(0, 2**32, BUCKETS, dtype=np.uint32)
_TIMES = _rng.integers(0, 2**31, BUCKETS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle fingerprints of each text, sorted, and where each text's begin."""
    begin, end, before = at.spans(data, offsets, at.SPACE_WORD)
    word = at.span_fingerprints(data, begin, end)
    n = np.diff(before)
    text = np.repeat(np.arange(len(n)), n)
    size = np.minimum(n, SHINGLE)[text]
    place = np.arange(len(word))
    ahead = np.append(word, np.zeros(SHINGLE, np.uint64))
    made = size.astype(np.uint64)
    for k in range(SHINGLE):
        part = np.where(k < size, ahead[k:k + len(word)], np.uint64(0))
        made = at.mixed(made * np.uint64(0x9FB21C651E98DF25) + part)
    whole = place + size <= before[text + 1]
    made, text = made[whole], text[whole]
    starts = np.searchsorted(text, np.arange(len(n) + 1))
    sets = [np.unique(made[a:b]) for a, b in zip(starts[:-1], starts[1:])]
    return (np.concatenate(sets) if sets else made), np.cumsum([0, *map(len, sets)])


def registers(shingles: np.ndarray) -> bytes:
    """Compressed sketch of one set: leading zeros and mantissa of each bucket's minimum.

    The high bytes of all buckets come first, then the low bytes.
    """
    low = np.full(BUCKETS, 0xFFFFFFFF, np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for i in range(0, len(short), 512):
        np.minimum(low, ((short[i:i + 512, None] ^ _XOR) * _TIMES).min(0), out=low)
    # A double holds just these: its exponent is 31 less the leading zeros.
    bits = (low.astype(np.float64) + 1).view(np.uint64) >> np.uint64(52 - MANTISSA)
    both = (bits - np.uint64(1023 << MANTISSA)).astype(">u2").view(np.uint8).reshape(-1, 2)
    return both.T.tobytes()


def similarity(low: np.ndarray, other: np.ndarray, n: np.ndarray, m: int) -> np.ndarray:
    """Jaccard similarity of sets of ``n`` shingles with one of ``m``, from low register bytes.

    Different minima share their low byte once in 256 times; that share is taken off. Sets
    of different sizes cannot be more similar than the smaller is to the larger.
    """
    equal = (low == other).mean(1)
    return np.minimum((equal - 1 / 256) / (1 - 1 / 256), np.minimum(n, m) / np.maximum(n, m))


def worth_confirming(percent: int) -> float:
    """Least estimate to confirm: four standard deviations below the threshold."""
    return percent / 100 - 4 * (percent / 100 * (1 - percent / 100) / BUCKETS) ** 0.5


def band_size(percent: int) -> int:
    """Buckets in a band: as many as miss no more than ``MISSED`` of the links."""
    missed = lambda size: (1 - (percent / 100) ** size) ** (BUCKETS // size)
    return max((size for size in range(1, BUCKETS + 1) if missed(size) <= MISSED), default=1)


def _signatures(docs: DataFrame) -> DataFrame:
    """``doc``, its set's size ``n``, fingerprint ``k1``, ``k2``, and its sketch."""
    def run(batches):
        for batch in batches:
            for rows, data, offsets in at.text_blocks(batch.column("body")):
                made, starts = shingle_sets(data, offsets)
                sums = [np.concatenate([[0], np.cumsum(at.mixed(made ^ np.uint64(c)))]).astype(np.uint64)
                        for c in (0, 0x5851F42D4C957F2D)]
                keys = [(s[starts[1:]] - s[starts[:-1]]).view(np.int64) for s in sums]
                sketch = [registers(made[a:b]) for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(rows.start, len(sketch)), pa.array(np.diff(starts)),
                     *map(pa.array, keys), pa.array(sketch, pa.binary())],
                    ["doc", "n", "k1", "k2", "sketch"])
    return docs.mapInArrow(run, "doc long, n long, k1 long, k2 long, sketch binary")


def _shared_enough(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets are linked."""
    if not len(a) or not len(b):
        return False
    both = int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def _sets(bodies: pa.Array) -> list[np.ndarray]:
    """The shingles of every text."""
    out = []
    for _, data, offsets in at.text_blocks(bodies):
        made, starts = shingle_sets(data, offsets)
        out += np.split(made, starts[1:-1])
    return out


def _forest(rows: pa.RecordBatch, cuts: np.ndarray, percent: int):
    """Edges of a spanning forest of each cell, the most similar pairs first."""
    node, n = (rows.column(c).to_numpy() for c in ("node", "n"))
    sketch = fixed_rows(rows.column("sketch"), np.uint8)
    least, out = worth_confirming(percent), []
    for start, stop in zip(cuts[:-1], cuts[1:]):
        rest = np.arange(start + 1, stop)
        best, parent, now = np.full(len(rest), -1.0), np.zeros(len(rest), np.int64), start
        while len(rest):
            like = similarity(sketch[rest], sketch[now], n[rest], n[now])
            closer = like > best
            best[closer], parent[closer] = like[closer], now
            k = int(best.argmax())
            now = rest[k]
            if best[k] >= least:
                out.append((node[now], node[parent[k]]))
            rest, best, parent = (np.delete(x, k) for x in (rest, best, parent))
    pairs = np.array(out, np.int64).reshape(-1, 2)
    return pairs.max(1, initial=-2**63), pairs.min(1, initial=2**63 - 1)


def _across(rows: pa.RecordBatch, cuts: np.ndarray, percent: int):
    """Links that join different components of a cell; links within one are not looked for."""
    node, n, own = (rows.column(c).to_numpy() for c in ("node", "n", "component"))
    sketch, own = fixed_rows(rows.column("sketch"), np.uint8), own.copy()
    shingles = _sets(rows.column("body"))
    least, out = worth_confirming(percent), []
    for start, stop in zip(cuts[:-1], cuts[1:]):
        for i in range(start, stop - 1):
            other = i + 1 + np.flatnonzero(own[i + 1:stop] != own[i])
            like = similarity(sketch[other], sketch[i], n[other], n[i])
            for j in other[like >= least]:
                if own[i] != own[j] and _shared_enough(shingles[i], shingles[j], percent):
                    out.append((node[i], node[j]))
                    here = own[start:stop]
                    here[here == own[j]] = own[i]
    pairs = np.array(out, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _confirmed(pairs: DataFrame, bodies: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough."""
    def run(batches):
        for batch in batches:
            linked = [_shared_enough(a, b, percent)
                      for a, b in zip(_sets(batch.column(2)), _sets(batch.column(3)))]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    side = lambda c: bodies.select(F.col("node").alias(c), F.col("body").alias(f"{c}_body"))
    return (pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_body", "b_body")
            .mapInArrow(run, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row of ``docs``.

    A component is what links of at least ``percent`` percent similarity join; its id is
    its smallest document id and that document is kept. Null, empty and wordless texts
    have no shingles and are linked with nothing; a text of under five words is one
    shingle. A row without an id is kept and has no component. ``doc_id`` is an integer;
    rows that repeat one are expected to repeat its text.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("body"))
    signed = stored(_signatures(docs), "sketches")
    nodes = stored(signed.where("n > 0 and doc is not null").groupBy("k1", "k2", "n")
                   .agg(F.min("doc").alias("node"), F.first("sketch").alias("sketch")), "nodes")
    band = band_size(percent)
    keys = nodes.select("node", F.explode(F.array(*(
        F.xxhash64(F.lit(b), F.substring("sketch", b + 1, band), F.substring("sketch", BUCKETS + b + 1, band))
        for b in range(0, BUCKETS - band + 1, band)))).alias("bucket"))
    cells = stored(shared_cells(keys), "cells")
    sketches = nodes.select("node", "n", F.substring("sketch", BUCKETS + 1, BUCKETS).alias("sketch"))
    pairs = stored(by_cell(cells.join(sketches, "node"), partial(_forest, percent=percent), "a long, b long").distinct(), "pairs")
    ends = stored(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "ends")
    bodies = stored(docs.withColumnRenamed("doc", "node").join(ends, "node", "left_semi"), "bodies")
    links = stored(_confirmed(pairs, bodies, percent), "confirmed")

    joined = connected_components(links)
    known = (cells.where("m > 2").join(ends, "node", "left_semi").join(joined, "node", "left")
             .withColumn("component", F.coalesce("component", "node")))
    mixed = (known.groupBy("bucket", "cell").agg(F.min("component").alias("x"), F.max("component").alias("y"))
             .where("x != y").select("bucket", "cell"))
    more = by_cell(known.join(mixed, ["bucket", "cell"]).join(sketches, "node").join(bodies, "node"),
                   partial(_across, percent=percent), "a long, b long")
    joined = merged_components(joined, more)

    group = nodes.select("k1", "k2", "n", "node").join(joined, "node", "left").select(
        "k1", "k2", "n", F.coalesce("component", "node").alias("component"))
    own = F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc"))
    return signed.drop("sketch").join(group, ["k1", "k2", "n"], "left").select(
        F.col("doc").alias("doc_id"), F.col("n").alias("n_shingles"), own.alias("component_id"),
        F.coalesce(F.col("doc") == own, F.lit(True)).alias("kept"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_duplicate_groups(spark.read.parquet(table_path(base_dir, "documents")), percent=85)
