import numpy as np
import pytest

from prodlytics.llm import similar_vectors
from prodlytics.llm.similar_vectors import link_similar_vectors


def brute_force(rows):
    good = [(i, np.array(v, float)) for i, v in rows if i is not None and v and None not in v
            and np.isfinite(v).all() and np.any(v)]
    links, root = {i: 0 for i, _ in rows}, {i: i for i, _ in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for k, (a, u) in enumerate(good):
        for b, v in good[:k]:
            if len(u) == len(v) and u @ v / np.linalg.norm(u) / np.linalg.norm(v) >= 0.95:
                links[a], links[b] = links[a] + 1, links[b] + 1
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted(((i, links[i], find(i), i is None or find(i) == i) for i, _ in rows), key=str)


@pytest.mark.parametrize("cell_rows", [1024, 10])
def test_finds_the_links_of_brute_force(spark, monkeypatch, cell_rows):
    monkeypatch.setattr(similar_vectors, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(3)
    base = rng.normal(size=(60, 32))
    rows = [v.tolist() for v in base]
    rows += [(v + rng.normal(size=32) * 0.1).tolist() for v in base[:20]]
    rows += [(base[0] + rng.normal(size=32) * 0.1).tolist() for _ in range(40)] + [base[1].tolist()] * 5
    rows += [None, [], [0.0] * 32, [float("nan")] + [1.0] * 31, [float("inf")] * 32, [1.0, None], [1.0, 2.0], [2.0, 4.1]]
    rows = [(5 * i + 3, v) for i, v in enumerate(rows)] + [(None, [1.0, 2.0])]
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, node int")
    got = sorted((tuple(r) for r in link_similar_vectors(df).collect()), key=str)
    want = brute_force(rows)
    assert [g[0] for g in got] == [w[0] for w in want] and len(got) == len(rows)
    assert all(g[1] <= w[1] for g, w in zip(got, want))
    assert sum(g[1] for g in got) >= 0.97 * sum(w[1] for w in want)
    assert sum(g == w for g, w in zip(got, want)) >= 0.97 * len(want)


def test_finds_links_of_vectors_that_share_a_direction(spark):
    rng = np.random.default_rng(8)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    base = unit(0.6 * unit(rng.normal(size=(2000, 64))) + 0.8 * np.eye(64)[0])
    aside = rng.normal(size=base.shape)
    aside = unit(aside - (aside * base).sum(1, keepdims=True) * base)
    rows = np.concatenate([base, 0.951 * base + (1 - 0.951 ** 2) ** 0.5 * aside])
    want = (rows @ rows.T >= 0.95).sum() - len(rows)
    df = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    got = sum(r.n_links for r in link_similar_vectors(df).collect())
    assert want >= len(rows) and 0.97 * want <= got <= want


def test_bits_that_never_agree_leave_one_bucket():
    bits, tables = similar_vectors.table_shape(1000, np.zeros(5))
    assert (bits, tables) == (0, 1)
    vectors = np.eye(4)
    assert (similar_vectors.Rotations(vectors, 0).keys(vectors, bits) == 0).all()


def test_empty_table(spark):
    assert link_similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
