"""Near-duplicate embeddings: rotated binary codes, Hamming tables, exact cosines.

Iterative quantisation learns rotations for which the signs of a vector's coordinates
are balanced bits that keep close vectors close. The bits of several rotations are cut
into substrings; each indexes one table, and vectors that share a substring are compared
by their original coordinates. The substrings get longer and the tables more as the
number of vectors grows, so buckets stay small and the chance to find a link stays the same.

Codes are made from vectors less their mean. Where all vectors share a direction, that
widens the angle between close ones, and their bits agree less often. So the tables are
planned for the angles that sampled vectors have with partners made at the threshold.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.llm import arrow_text as at
from prodlytics.llm.components import by_cell, connected_components, shared_cells, stored
from prodlytics.sources.tables import table_path

COSINE = 0.95
RECALL = 0.97  # expected for links of just COSINE; closer ones are found more often
SAMPLE_ROWS = 10_000  # vectors that the rotations are learned from
SAMPLE_PAIRS = 2000  # of them, those that get a partner at the threshold
CELL_ROWS = 1024


def bit_agreement(sample: np.ndarray, cosine: float = COSINE, seed: int = 6) -> np.ndarray:
    """For sampled unit vectors, the chance that a bit is the same for a partner at ``cosine``."""
    v = sample[:SAMPLE_PAIRS]
    aside = np.random.default_rng(seed).normal(size=v.shape)
    aside -= (aside * v).sum(1, keepdims=True) * v
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-300)
    a, b = (x - sample.mean(0) for x in (v, cosine * v + math.sqrt(1 - cosine ** 2) * aside))
    lengths = np.linalg.norm(a, axis=1) * np.linalg.norm(b, axis=1)
    return 1 - np.arccos(np.clip((a * b).sum(1) / np.maximum(lengths, 1e-300), -1, 1)) / math.pi


def table_shape(n: int, agree: np.ndarray, cosine: float = COSINE) -> tuple[int, int]:
    """Bits of a substring and number of tables for ``n`` vectors with such a bit agreement.

    Where bits agree so seldom that it would take more than twice the tables that the
    plain angle asks for, substrings are shorter instead: buckets grow, recall stays.
    """
    bits = min(60, math.ceil(math.log2(max(n, 2))) + 4)
    plain = (1 - math.acos(cosine) / math.pi) ** bits
    tables = math.ceil(math.log(1 - RECALL) / math.log(1 - plain))
    if not len(agree):
        return bits, tables
    found = lambda bits, tables: 1 - ((1 - agree ** bits) ** tables).mean()
    while found(bits, 2 * tables) < RECALL:
        bits -= 1
    return bits, next(t for t in range(1, 2 * tables + 1) if found(bits, t) >= RECALL)


class Rotations:
    """As many learned bits as the tables need."""

    def __init__(self, sample: np.ndarray, n_bits: int, rounds: int = 20, seed: int = 5):
        rng = np.random.default_rng(seed)
        size = sample.shape[1]
        self.mean = sample.mean(0) if len(sample) else np.zeros(size)
        centred = sample - self.mean
        axes = np.linalg.svd(centred.T @ centred)[0]
        made = []
        for _ in range(max(1, math.ceil(n_bits / size))):
            turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
            reduced = centred @ axes
            for _ in range(rounds):
                u, _, v = np.linalg.svd(np.sign(reduced @ turn).T @ reduced)
                turn = (u @ v).T
            made.append(axes @ turn)
        self.turn = np.concatenate(made, axis=1)[:, :n_bits]

    def keys(self, vectors: np.ndarray, bits: int) -> np.ndarray:
        """One integer for each table; without bits, one table has all vectors in a bucket."""
        if not bits:
            return np.zeros((len(vectors), 1), np.int64)
        signs = (vectors - self.mean) @ self.turn > 0
        return signs.reshape(len(vectors), -1, bits) @ (1 << np.arange(bits, dtype=np.int64))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    """Unit vectors in double precision; shorter ones are filled up with zeros."""
    values, ends = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), size))
    out[np.arange(size) < ends[:, None]] = values
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _links_in_cells(size: int, cosine: float):
    """Links of every node of a cell that no earlier table has, and a node it is joined to."""
    def compare(rows: pa.RecordBatch, cuts: np.ndarray):
        node, copies, own, table, length = (
            rows.column(c).to_numpy() for c in ("node", "copies", "own", "table", "length"))
        vectors = _matrix(rows.column("embedding"), size)
        keys = rows.column("keys").flatten().to_numpy().reshape(len(node), -1)
        out = []
        for start, stop in zip(cuts[:-1], cuts[1:]):
            v, k, block = vectors[start:stop], keys[start:stop], own[start:stop]
            i, j = np.nonzero(np.triu(v @ v.T >= cosine, 1))
            fresh = ~(k[i, :table[start]] == k[j, :table[start]]).any(1)
            fresh &= length[start + i] == length[start + j]
            if block.min() != block.max():  # two blocks meet here; each has a cell of its own
                fresh &= block[i] != block[j]
            i, j = i[fresh], j[fresh]
            weight = copies[start:stop]
            n = np.bincount(i, weight[j], stop - start) + np.bincount(j, weight[i], stop - start)
            root = np.arange(stop - start)
            while True:
                least = root.copy()
                np.minimum.at(least, i, root[j])
                np.minimum.at(least, j, root[i])
                if (least == root).all():
                    break
                root = least
            linked = np.flatnonzero(n)
            out.append(np.column_stack([node[start + linked], node[start + root[linked]], n[linked].astype(np.int64)]))
        return np.concatenate(out).T if out else np.zeros((3, 0), np.int64)
    return compare


def link_similar_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                         cosine: float = COSINE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    Two vectors of one length are linked when their cosine, in double precision, is at
    least ``cosine``. Vectors that are null, empty or zero, or hold a null or non-finite
    component, are linked with nothing, as are rows without an id. Equal vectors are
    compared as one and counted as many; a repeated row counts as one more vector.
    """
    rows = vectors.select(F.col(vec_id).cast("long").alias("vec_id"),
                          F.col(embedding).cast("array<double>").alias("embedding"))
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("vec_id").isNotNull() & fine & F.exists("embedding", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("embedding", F.when(usable, F.col("embedding")))
    nodes = stored(rows.where("embedding is not null").groupBy("embedding").agg(
        F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vectors")
    n, size = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    size = size or 1
    sample = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("embedding").toArrow()
    sample = _matrix(sample.column(0).combine_chunks(), size) if n else np.zeros((0, size))
    bits, tables = table_shape(n, bit_agreement(sample, cosine) if n else np.zeros(0), cosine)
    shared = vectors.sparkSession.sparkContext.broadcast(Rotations(sample, bits * tables))

    def code(batches):
        for batch in batches:
            keys = shared.value.keys(_matrix(batch.column("embedding"), size), bits)
            yield pa.RecordBatch.from_arrays([batch.column("node"), at.list_array(
                keys.ravel(), np.full(len(keys), tables))], ["node", "keys"])
    codes = stored(nodes.select("node", "embedding").mapInArrow(code, "node long, keys array<long>"), "codes")
    keys = codes.select("node", F.posexplode("keys").alias("table", "key")).select(
        "node", "table", F.xxhash64("table", "key").alias("bucket"))
    members = (shared_cells(keys, CELL_ROWS, every=True).join(codes, "node").join(nodes, "node")
               .withColumn("length", F.size("embedding")))
    found = stored(by_cell(members, _links_in_cells(size, cosine), "node long, other long, n long"), "found")
    joined = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    per_node = (nodes.join(found.groupBy("node").agg(F.sum("n").alias("n")), "node", "left")
                .join(joined, "node", "left")
                .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                        F.coalesce("component", "node").alias("component_id")))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(per_node, "embedding", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The links and the group of every embedding."""
    return link_similar_vectors(spark.read.parquet(table_path(base_dir, "embeddings")))
