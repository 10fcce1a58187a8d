import os
import random

import numpy as np
from tokenizers import Tokenizer

from prodlytics.llm import token_files


def texts():
    rng = random.Random(6)
    out = [None, "", " ", "  ", "a  b\n\n c \n d", "<|endoftext|>", "x" * 5000, "the cat " * 30000,
           "a   b 　c", "tail  ", "\n lead", "é \U0001f600 ü  !  ?", "it's I'll  we've"]
    return out + ["".join(rng.choice(["word", " ", "  ", "\n", "The", "é", ".", "12", " "])
                          for _ in range(50)) for _ in range(300)]


def test_files_give_back_what_the_library_encodes(spark, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_TOKENS", 5000)
    monkeypatch.setattr(token_files, "LEAST", 2)
    path = f"{os.environ['TOKENIZER_DIR']}/{token_files.TOKENIZER_FILE}"
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    rows = [(i * 7 % 997, t, 1) for i, t in enumerate(texts())]
    df = spark.createDataFrame([*rows, rows[20]], "doc_id long, text string, part int")
    token_files.write_tokens(df, open(path).read(), f"{scratch}/t")
    got = sorted(token_files.read_tokens(spark, f"{scratch}/t").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == sorted(r[0] for r in [*rows, rows[20]])
    text, start = dict((r[0], r[1]) for r in rows), 0
    for r in got:
        want = library.encode(text[r.doc_id] or "", add_special_tokens=False).ids + [0]
        assert r.start == start and np.frombuffer(r.ids, "<u4").tolist() == want
        start += len(want)
    some = token_files.read_tokens(spark, f"{scratch}/t", [7, 49]).collect()
    assert {r.doc_id: (r.start, r.ids) for r in some} == {
        r.doc_id: (r.start, r.ids) for r in got if r.doc_id in (7, 49)}
    token_files.write_tokens(df.limit(0), open(path).read(), f"{scratch}/none")
    assert token_files.read_tokens(spark, f"{scratch}/none").count() == 0


def test_rules_replace_repeated_pairs():
    ids = np.array([1, 2, 3, 3, 3, 3, 3, 0] * 500, np.uint32)
    symbols, left, rules = token_files.compress(ids, np.full(500, 8))
    lengths = token_files.expansion_lengths(rules, 4)
    assert len(symbols) < len(ids) / 2 and left.sum() == len(symbols)
    assert (token_files.expand(symbols, rules, lengths, 4) == ids).all()
