import random
import re

import pytest

from prodlytics.llm import components
from prodlytics.llm.near_duplicates import near_duplicate_groups


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def brute_force(docs, percent):
    sets = {i: shingles(t) for i, t in docs if i is not None}
    root = {i: i for i in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[:k]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return sorted(((i, len(shingles(t)), None if i is None else find(i), i is None or find(i) == i)
                   for i, t in docs), key=str)


def corpus():
    """Copies, a long chain of small edits, short texts and odd rows, made up for the test."""
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    texts = [" ".join(word() for _ in range(n)) for n in (200, 90, 30, 12, 6, 5, 4, 1) for _ in range(3)]
    chain = [word() for _ in range(150)]
    for _ in range(60):
        texts.append(" ".join(chain))
        chain[rng.randrange(150)] = word()
    for t in texts[:9]:
        w = t.split()
        texts.append(" ".join(w[:-1]).upper())
        texts.append("\t".join(w) + "\n")
        w[len(w) // 2] = "new"
        texts.append(" ".join(w))
    rng.shuffle(texts)
    docs = [(3 * i + 7, t) for i, t in enumerate(texts)]
    return docs + [(1, None), (2, ""), (3, " \n "), (None, texts[0]), docs[5], (4, "x y " * 30000), (5, "x y " * 30001)]


@pytest.mark.parametrize("cell_rows, percent", [(2048, 85), (9, 85), (2048, 80)])
def test_equals_brute_force(spark, monkeypatch, cell_rows, percent):
    monkeypatch.setattr(components.shared_cells, "__defaults__", (cell_rows, False))
    docs = corpus()
    df = spark.createDataFrame([(*d, 0, 0) for d in docs], "doc_id long, text string, node int, n int")
    got = sorted((tuple(r) for r in near_duplicate_groups(df, percent=percent).collect()), key=str)
    assert got == brute_force(docs, percent)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_path(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b")
    out = components.connected_components(links)
    assert out.count() == 301 and out.where("component != 0").count() == 0


def test_added_links_merge_components(spark):
    rng = random.Random(6)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(50)]
    of = lambda rows: spark.createDataFrame(rows, "a long, b long")
    rows = lambda df: sorted((r.node, r.component) for r in df.collect())
    first = components.connected_components(of(links[:30]))
    assert rows(components.merged_components(first, of(links[30:]))) == rows(components.connected_components(of(links)))
    assert rows(components.merged_components(first, of([]))) == rows(first)
