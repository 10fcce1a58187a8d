import hashlib
import re

import pytest

from prodlytics.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    out = []
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for item_id, item in items:
            iw = words(item)
            size = min(13, len(iw))
            for k in range(len(iw) - size + 1 if size else 0):
                for i in range(len(w) - size + 1):
                    if w[i:i + size] == iw[k:k + size]:
                        hit.update(range(i, i + size))
                        found.add(item_id)
        ids = sorted(str(i) for i in found if i is not None)
        out.append((doc_id, len(w), len(hit), len(ids),
                    hashlib.sha256(",".join(ids).encode()).hexdigest(),
                    bool(hit) and 20 * len(hit) >= len(w)))
    return sorted(out, key=str)


LONG = " ".join(f"w{i}" for i in range(30))
ITEMS = [(1, LONG), (2, "Short item é1"), (10, LONG + " tail"), (None, "no id here"), (3, ""),
         (4, None), (5, "a a a a a a a a a a a a a a"), (2, LONG + " other text")]
DOCS = [(0, LONG.upper() + " x"), (1, None), (2, ""), (3, "--- !!"), (4, "SHORT, item É1 short item é1"),
        (5, "a " * 40), (6, " ".join(f"w{i}" for i in range(5, 17))), (7, "no id here"),
        (8, "b " * 3000 + LONG), (8, "b " * 3000 + LONG), (None, "z " + " ".join(LONG.split()[4:17])),
        (11, LONG + " short item é1"), (9, "w" * 70000 + " short item é1")]


@pytest.mark.parametrize("block_chars", [10**6, 60])
def test_equals_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(dc, "BLOCK_CHARS", block_chars)
    docs = spark.createDataFrame([(i, t, "extra") for i, t in DOCS], "doc_id long, text string, found string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    out = dc.find_benchmark_passages(docs, items)
    assert out.columns == ["doc_id", "text", "found", "found_"]
    got = out.select("doc_id", *dc.contamination(out, "found_").values()).collect()
    assert sorted(map(tuple, got), key=str) == brute_force(DOCS, ITEMS)


def test_empty_tables(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    out = dc.find_benchmark_passages(docs, items)
    assert out.where("size(found.hit_from) > 0").count() == 0 and out.count() == len(DOCS)
    assert dc.find_benchmark_passages(docs.limit(0), items).count() == 0
