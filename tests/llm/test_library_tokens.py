import os
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from prodlytics.llm import arrow_text as at
from prodlytics.llm import library_tokens
from prodlytics.llm.section_tokens import TOKENIZER_FILE
from tests.llm.test_token_files import texts


@pytest.fixture
def tokenizer_json():
    with open(f"{os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}") as f:
        return f.read()


def encoded(encoder, some):
    """Ids of each text."""
    out = []
    for _, data, offsets in at.text_blocks(pa.array(some, pa.string())):
        ids, sizes = encoder.encode(data, offsets)
        out += [x.tolist() for x in np.split(ids, np.cumsum(sizes)[:-1])]
    return out


def library_ids(tokenizer_json, some):
    library = Tokenizer.from_str(tokenizer_json)
    library.encode_special_tokens = True
    return [library.encode(t or "", add_special_tokens=False).ids for t in some]


class Counted:
    """A tokenizer that counts the characters it is given."""

    def __init__(self, made, given):
        self.made, self.given = made, given

    def __getattr__(self, name):
        return getattr(self.made, name)

    def encode_batch_fast(self, some, **options):
        self.given.append(sum(map(len, some)))
        return self.made.encode_batch_fast(some, **options)


def test_remembered_words_do_not_go_to_the_library_again(tokenizer_json):
    encoder, given = library_tokens.PieceEncoder(tokenizer_json), []
    for name in ("tokenizer", "word_tokenizer"):
        made = getattr(encoder, name, None)
        vars(encoder)[name] = Counted(made, given)
    text = " " + " ".join(map("".join, product("abcdefghijklmnopqrstuvwxyz", repeat=4)))
    first = encoded(encoder, [text])
    before = sum(given)
    assert encoded(encoder, [text]) == first
    assert sum(given) - before < before / 4


def test_long_texts_with_equal_fingerprints_keep_their_own_ids(tokenizer_json):
    # Made up for this test: sums of powers modulo 2^64 do not tell these two texts apart.
    ones = [bin(i).count("1") % 2 for i in range(1024)]
    some = ["".join("ab"[x] for x in ones), "".join("ba"[x] for x in ones)]
    assert encoded(library_tokens.PieceEncoder(tokenizer_json), some) == library_ids(tokenizer_json, some)


def test_ids_stay_right_when_pieces_are_forgotten(tokenizer_json, monkeypatch):
    monkeypatch.setattr(library_tokens, "SLOT_BITS", 4)
    monkeypatch.setattr(library_tokens, "CACHED_IDS", 500)
    monkeypatch.setattr(library_tokens, "JOINED_BYTES", 50)
    encoder, some = library_tokens.PieceEncoder(tokenizer_json), texts()
    got = [ids for t in some for ids in encoded(encoder, [t])]
    assert got == library_ids(tokenizer_json, some)
