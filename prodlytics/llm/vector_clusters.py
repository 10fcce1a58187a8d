"""Cluster vectors around centroids, with distances read from subvector dictionaries.

Vectors are rounded to integers once and stored in shards. A shard cuts its vectors into
blocks of neighbouring dimensions and keeps each block's distinct subvectors, with one
code per vector. Nothing is lost by this. A round then computes the distances to all centroids
once per distinct subvector; a vector's distance is the sum over its codes. The sums for the
next centroids come from how often a cluster uses each code. All of it is integer
arithmetic, so the result does not depend on how the vectors are dealt out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.llm import arrow_text as at
from prodlytics.llm.components import stored
from prodlytics.sources.tables import table_path

CLUSTERS = 8
ROUNDS = 10
SCALE = 1024  # a component x becomes floor(SCALE * x)
SHARD_ROWS = 1 << 14  # codes fit in 16 bits
WIDEN = 4  # neighbouring blocks become one while it has this many vectors per distinct subvector
LARGEST = 2**27  # integers below it keep the squared distance of 64 components within a long

SHARDS = ("ids array<long>, blocks array<struct<width: int, subvectors: binary, codes: binary>>")


def subvector_blocks(rows: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct subvectors and the code of each row, for consecutive blocks of columns.

    Blocks start one column wide. Two neighbours are joined while their distinct
    subvectors are few against the rows, as in sets of copies or of coarse vectors.
    """
    blocks = []
    for column in rows.T:
        values, codes = np.unique(column, return_inverse=True)
        blocks.append((values[:, None], codes))
    joined = True
    while joined:
        joined, out, i = False, [], 0
        while i < len(blocks):
            if i + 1 < len(blocks):
                (left, a), (right, b) = blocks[i:i + 2]
                both, codes = np.unique(a.astype(np.int64) * len(right) + b, return_inverse=True)
                if len(both) * WIDEN <= len(rows):
                    out.append((np.hstack([left[both // len(right)], right[both % len(right)]]), codes))
                    joined, i = True, i + 2
                    continue
            out.append(blocks[i])
            i += 1
        blocks = out
    return blocks


def encode_shards(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Shards of the vectors ``id``, ``v``, which all have the same number of components."""
    def run(batches):
        for whole in batches:
            for i in range(0, whole.num_rows, SHARD_ROWS):
                batch = whole.slice(i, SHARD_ROWS)
                values = batch.column("v").flatten().to_numpy().astype(np.float64)
                rows = np.floor(values * scale).astype(np.int64).reshape(batch.num_rows, -1)
                blocks = [{"width": words.shape[1], "subvectors": words.astype("<i4").tobytes(),
                           "codes": codes.astype("<u2").tobytes()} for words, codes in subvector_blocks(rows)]
                yield pa.RecordBatch.from_pylist([{"ids": batch.column("id").to_numpy(), "blocks": blocks}],
                                                 schema=schema)
    schema = pa.schema([("ids", pa.list_(pa.int64())), ("blocks", pa.list_(pa.struct(
        [("width", pa.int32()), ("subvectors", pa.binary()), ("codes", pa.binary())])))])
    return vectors.select("id", "v").mapInArrow(run, SHARDS)


def _decoded(blocks: pa.Array):
    """``(first column, distinct subvectors, codes)`` of each block of one shard."""
    column = 0
    for width, words, codes in zip(*(blocks.field(k) for k in ("width", "subvectors", "codes"))):
        width = width.as_py()
        words = np.frombuffer(words.as_buffer(), "<i4").astype(np.int64).reshape(-1, width)
        yield column, words, np.frombuffer(codes.as_buffer(), "<u2")
        column += width


def nearest(blocks: list, centroids: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Cluster of each row of a shard and its squared distance; ties go to the smaller number."""
    total = np.zeros((rows, len(centroids)), np.int64)
    for column, words, codes in blocks:
        part = centroids[:, column:column + words.shape[1]]
        total += ((words[:, None, :] - part[None]) ** 2).sum(2)[codes]
    cluster = total.argmin(1)
    return cluster, total[np.arange(rows), cluster]


def _next_centroids(shards: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Componentwise floor of the mean of each cluster; clusters without vectors stay."""
    def run(batches):
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for ids, packed in zip(batch.column("ids"), batch.column("blocks")):
                blocks = list(_decoded(packed.values))
                cluster, _ = nearest(blocks, centroids, len(ids))
                sizes += np.bincount(cluster, minlength=len(centroids))
                for column, words, codes in blocks:
                    used = np.bincount(cluster * len(words) + codes, minlength=len(centroids) * len(words))
                    sums[:, column:column + words.shape[1]] += used.reshape(len(centroids), -1) @ words
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(centroids), dtype=np.int32)), pa.array(sizes), pa.array(list(sums))],
            ["cluster", "n", "sums"])

    parts = shards.mapInArrow(run, "cluster int, n long, sums array<long>").where("n > 0")
    totals = (parts.select("cluster", "n", F.posexplode("sums").alias("place", "s"))
              .groupBy("cluster", "place").agg(F.sum("n").alias("n"), F.sum("s").alias("s")).collect())
    out = centroids.copy()
    for r in totals:
        out[r.cluster, r.place] = r.s // r.n
    return out


def first_centroids(vectors: DataFrame, clusters: int = CLUSTERS, scale: int = SCALE, seed: int = 3) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    rows = vectors.orderBy(rank, "v").limit(clusters).select("v").collect()
    return np.array([np.floor(np.array(r.v, np.float64) * scale) for r in rows]).astype(np.int64)


def cluster_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                    dimensions: int = 64, clusters: int = CLUSTERS, rounds: int = ROUNDS) -> DataFrame:
    """``vec_id``, ``cluster``, ``distance``, ``cluster_inertia``, ``inertia``, ``centroid`` per vector.

    Vectors that are null, have another number of components, hold null or non-finite
    ones, or one of 2**27 / 1024 and more in size (its distance would not fit in a long)
    are left out, and so are rows without an id. Repeated rows count as often as they
    occur. Fewer vectors than ``clusters`` give that many clusters; an empty table gives an empty result.
    """
    sound = F.forall(embedding, lambda x: F.coalesce(F.abs(x) < LARGEST / SCALE, F.lit(False)))
    kept = vectors.where(F.col(vec_id).isNotNull() & (F.size(embedding) == dimensions) & sound) \
        .select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).alias("v"))
    shards = stored(encode_shards(kept), "vector-shards")
    centroids = first_centroids(kept, clusters)
    for _ in range(rounds if len(centroids) else 0):
        moved = _next_centroids(shards, centroids)
        if (moved == centroids).all():  # later rounds would change nothing
            break
        centroids = moved

    def assign(batches):
        for batch in batches:
            for ids, packed in zip(batch.column("ids"), batch.column("blocks")):
                cluster, distance = nearest(list(_decoded(packed.values)), centroids, len(ids))
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(cluster.astype(np.int32)), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])
    found = stored(shards.mapInArrow(assign, "vec_id long, cluster int, distance long"), "assigned")
    sums = {r.cluster: r.s for r in found.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    about = found.sparkSession.createDataFrame(
        [(k, s, sum(sums.values()), centroids[k].tolist()) for k, s in sums.items()],
        "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(about), "cluster").select(  # one row per cluster
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")


def embedding_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every embedding, with a digest of its centroid."""
    found = cluster_vectors(spark.read.parquet(table_path(base_dir, "embeddings")))
    numbers = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(numbers, 256).alias("centroid_sha256"))
