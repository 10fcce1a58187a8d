import random

import numpy as np

from prodlytics.llm import line_runs


def brute_force(docs, min_words):
    """Delete the later copy of every longest common run of at least min_words words.

    All lines stand in one row, in document order. Shifted against itself by any number of
    lines, the row shows each longest common run as an unbroken stretch of equal lines.
    """
    order = sorted(set(docs), key=lambda d: (d[0] is None, d[0] or 0))
    number, row, words, place = {}, [], [], []
    for k, (_, text) in enumerate(order):
        for i, x in enumerate((text or "").split("\n")):
            if x:
                row.append(number.setdefault(x, len(number)))
                words.append(len(x.split()))
                place.append((k, i))
        row.append(-1 - k)  # equal to no other line
        words.append(0)
        place.append((k, None))
    row, before = np.array(row), np.cumsum([0, *words])
    gone = [set() for _ in order]
    for shift in range(1, len(row)):
        edge = np.flatnonzero(np.diff(np.concatenate([[0], row[shift:] == row[:-shift], [0]]))) + shift
        for a, b in edge.reshape(-1, 2):
            if before[b] - before[a] >= min_words:
                gone[place[a][0]].update(range(place[a][1], place[b - 1][1] + 1))
    by = {}
    for (doc_id, text), lines in zip(order, gone):
        kept = None if text is None else "\n".join(
            x for i, x in enumerate(text.split("\n")) if i not in lines)
        by[doc_id, text] = (doc_id, kept, len(lines))
    return sorted((by[d] for d in docs), key=str)


def test_equals_brute_force(spark):
    rng = random.Random(5)
    lines = ["a b c", "d", "", "e f", "g h i j", "k l m n o p q r", " ", "é ü", "A b c"]
    docs = [(i, "\n".join(rng.choice(lines) for _ in range(rng.choice([0, 1, 3, 12, 40]))))
            for i in range(60)]
    docs += [(60, None), (61, ""), (62, "x\n" * 5000 + "tail"), (5, docs[5][1]), (None, docs[7][1]),
             (63, docs[9][1]), (64, "w " * 40000)]
    df = spark.createDataFrame([(*d, 1, "z") for d in docs], "doc_id long, text string, id int, deleted string")
    out = line_runs.delete_repeated_runs(df, min_words=8)
    assert out.columns == ["doc_id", "text", "id", "deleted", "deleted_"]
    got = sorted(((r.doc_id, r.text, sum(x["end"] - x["first"] for x in r.deleted_)) for r in out.collect()), key=str)
    assert got == brute_force(docs, 8)


def test_short_last_lines_of_a_copy_go_too(spark):
    passage = "\n".join([" ".join(f"w{i}" for i in range(60)), "and five words more here"])
    df = spark.createDataFrame([(1, passage), (2, passage), (3, f"new\n{passage}\nend")], "doc_id long, text string")
    out = {r.doc_id: r.text for r in line_runs.delete_repeated_runs(df).collect()}
    assert out == {1: passage, 2: "", 3: "new\nend"}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    assert line_runs.delete_repeated_runs(df).count() == 0
