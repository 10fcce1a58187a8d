import hashlib
import math
import random

import numpy as np
import pytest

from prodlytics.llm.vector_clusters import cluster_vectors, subvector_blocks


def by_hand(vectors, clusters, rounds):
    """Assign and average in plain integers, one vector at a time."""
    rows = {k: [math.floor(1024 * x) for x in v] for k, v in vectors.items()}
    order = sorted(rows, key=lambda k: hashlib.sha256(f"3:{k}".encode()).hexdigest())
    centres = [rows[k] for k in order[:clusters]]
    gap = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min(range(len(centres)), key=lambda c: (gap(v, centres[c]), c))
    for _ in range(rounds):
        own = {k: nearest(v) for k, v in rows.items()}
        groups = [[rows[k] for k in rows if own[k] == c] for c in range(len(centres))]
        centres = [[sum(col) // len(g) for col in zip(*g)] if g else c for g, c in zip(groups, centres)]
    return {k: (nearest(v), gap(v, centres[nearest(v)]), centres[nearest(v)]) for k, v in rows.items()}


@pytest.mark.parametrize("kind", ["spread", "coarse", "copies"])
def test_same_as_one_vector_at_a_time(spark, kind):
    rng = random.Random(kind)
    draw = {"spread": lambda: rng.gauss(0, 0.3), "coarse": lambda: rng.choice([-0.5, 0.0, 0.25]),
            "copies": lambda: rng.gauss(0, 0.3)}[kind]
    vectors = {i: [draw() for _ in range(6)] for i in range(300)}
    if kind == "copies":
        vectors |= {i: vectors[7] for i in range(100, 300)}
    odd = [(1000, None), (1001, [0.1] * 5), (1002, [0.1] * 5 + [None]), (1003, [math.nan] + [0.1] * 5),
           (1004, [math.inf] + [0.1] * 5), (None, [0.1] * 6), (1005, [2.0**17] + [0.0] * 5)]
    df = spark.createDataFrame([(k, v, 0) for k, v in [*vectors.items(), *odd]],
                               "vec_id long, embedding array<double>, cluster int").repartition(5)
    got = cluster_vectors(df, dimensions=6, clusters=4, rounds=10).collect()
    want = by_hand(vectors, 4, 10)
    assert {r.vec_id: (r.cluster, r.distance, r.centroid) for r in got} == want and len(got) == 300
    assert {r.inertia for r in got} == {sum(d for _, d, _ in want.values())}
    for r in got:
        assert r.cluster_inertia == sum(d for c, d, _ in want.values() if c == r.cluster)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, [-0.5, 0.0])], "vec_id long, embedding array<float>")
    assert [r.distance for r in cluster_vectors(df, dimensions=2).collect()] == [0, 0, 0]
    assert cluster_vectors(df.limit(0), dimensions=2).collect() == []


def test_blocks_lose_nothing():
    rng = np.random.default_rng(5)
    for high in (2, 4, 10_000):
        rows = rng.integers(0, high, (500, 9))
        blocks = subvector_blocks(rows)
        assert (np.hstack([words[codes] for words, codes in blocks]) == rows).all()
        assert (len(blocks) == 9) == (high == 10_000)
