import hashlib
import random
import re

import pytest

from prodlytics.llm.conversation_trie import prefix_trie, turn_sequences

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def by_hand(convs):
    """Every node from a plain dictionary of openings."""
    members = {(): set(convs)}
    for c, turns in convs.items():
        for d in range(1, len(turns) + 1):
            members.setdefault(tuple(turns[:d]), set()).add(c)
    below = {p: [q for q in members if q[:len(p)] == p] for p in members}
    childless = {p for p in members if len(below[p]) == 1}
    out = set()
    for p, who in members.items():
        ends = ",".join(map(str, sorted(c for c in who if len(convs[c]) == len(p))))
        saved = sum((len(members[q]) - 1) * len(WORD.findall(q[-1][1])) for q in below[p] if q)
        out.add((min(who), len(p), min(members[p[:-1]]) if p else None, len(who),
                 sum(len(q) == len(p) + 1 for q in below[p]), len(childless & set(below[p])), saved,
                 hashlib.sha256(ends.encode()).hexdigest()))
    return out


@pytest.mark.parametrize("seed, partitions", [(1, 1), (2, 3), (3, 16), (4, 40)])
def test_nodes_match_all_openings(spark, seed, partitions):
    rng = random.Random(seed)
    # Made-up chat turns; few different ones, so that openings repeat.
    said = [("user", "hello  there"), ("bot", "hi"), ("user", ""), ("", "one two\tthree")]
    convs = {c: [rng.choice(said) for _ in range(rng.choice([1, 1, 2, 3, 6]))] for c in range(150)}
    convs |= {c: convs[3] for c in range(50, 110)}  # copies
    rows = [(c, t, r or None, x or None, 1) for c, turns in convs.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    coalesce = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        got = [tuple(r) for r in prefix_trie(turn_sequences(df)).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    assert len(got) == len(set(got)) and set(got) == by_hand(convs)


def test_order_of_turns_and_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string"
    # Made-up turns: a null turn comes first, equal turns go by role and text, repeated rows count.
    df = spark.createDataFrame([(1, 2, "b", "late"), (1, None, "a", "early"), (1, 2, "a", "x"), (None, 1, "a", "x"),
                                (2, 0, "a", "early"), (2, 1, "a", "x"), (2, 1, "a", "x")], schema)
    got = sorted((r.depth, r.conv_id, r.n_convs) for r in prefix_trie(turn_sequences(df)).collect())
    assert got == [(0, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, 1), (3, 2, 1)]
    assert prefix_trie(turn_sequences(df.limit(0))).collect() == []
    silent = spark.createDataFrame([(7, []), (5, [])], "conv_id long, steps array<struct<key: binary, words: long>>")
    assert [tuple(r)[:7] for r in prefix_trie(silent).collect()] == [(5, 0, None, 2, 0, 1, 0)]
