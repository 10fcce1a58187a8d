import os
import random

import numpy as np
import pytest
import tiktoken

from prodlytics.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(f"{os.environ['TOKENIZER_DIR']}/{byte_bpe.RANK_FILE}")


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_folded_words_equal_the_library(spark, ranks, library):
    rng = random.Random(4)
    words = [" the", "Straße", " naïve", "!!!!", "0123456789", "\n\n\n", " あい", "a"]
    words += ["".join(rng.choice("aeinrst é") for _ in range(12)).replace(" ", "") for _ in range(200)]
    df = spark.createDataFrame([(w,) for w in [*words, "", None]], "word string")
    for word, ids in byte_bpe.encode_words(df, ranks).collect():
        assert ids == (library.encode_ordinary(word) if word else None)


def test_documents_round_trip(spark, ranks, library):
    rng = random.Random(9)
    texts = [None, "", " ", "a  b\n\n c\t", "it's we'll I'D", "x" * 3000, "word " * 40000, "a  b  c",
             "\x1c\x1d a\x85b", "<|endoftext|>", "é \U0001f600\U0001f600 ١٢"]
    texts += ["".join(chr(rng.choice([rng.randrange(1, 0x250), rng.randrange(0x2000, 0x3100), 32])) for _ in range(60))
              for _ in range(200)]
    df = spark.createDataFrame([(i, t, b"z") for i, t in enumerate(texts)], "doc_id long, text string, tokens binary")
    words = byte_bpe.vocabulary(df, ranks)
    assert " word" in words.known
    out = byte_bpe.decode_documents(
        byte_bpe.encode_documents(df, words).selectExpr("doc_id", "text", "tokens_.*"), words).collect()
    for r in out:
        want = library.encode_ordinary(r.text or "")
        assert np.frombuffer(r.ids, "<u4").tolist() == want and r.n_tokens == len(want)
        assert bytes(r.decoded.bytes).decode() == (r.text or "")
    assert byte_bpe.encode_documents(df.limit(0), byte_bpe.vocabulary(df.limit(0), ranks)).count() == 0
