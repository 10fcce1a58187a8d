"""Encode blocks of texts with a byte-level vocabulary of the tokenizers library.

Byte-level vocabularies never join what stands before a single space or line feed and the
word after it, nor a word's letters and the marks that close it. Texts are cut there, and
a worker has the library encode a piece once, as long as it remembers it.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from prodlytics.llm import arrow_text as at

SLOT_BITS = 21  # a worker remembers up to 2^21 pieces, in 32 MB
CACHED_IDS = 1 << 23  # ids of remembered pieces, in another 32 MB
LONGEST = 64  # bytes of a remembered piece; fingerprints of longer texts can be made to agree
JOINED_BYTES = 200_000

# What a byte can be, as bits.
_GAP, _AFTER_GAP, _LETTER, _MARK = 1, 2, 4, 8
_KINDS = np.full(256, _AFTER_GAP, np.uint8)
_KINDS[:0x21] = 0
_KINDS[[0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = 0  # the last four also begin white space
_KINDS[[0x20, 0x0A]] |= _GAP
_KINDS[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] |= _LETTER
# ASCII marks without the apostrophe, which can belong to a word's end.
_KINDS[[*range(0x21, 0x27), *range(0x28, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] |= _MARK


def _kinds(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_KINDS.tobytes()), np.uint8)


def gather(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``values[start:start + size]`` of every span, one after the other."""
    ends = np.cumsum(size)
    return values[np.repeat(start - ends + size, size) + np.arange(ends[-1] if len(ends) else 0)]


class PieceEncoder:
    """A tokenizer, given as its JSON text, with the pieces encoded so far."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer_json = tokenizer_json
        self.n_ids = CACHED_IDS  # the first block makes the tables

    @cached_property
    def tokenizer(self) -> Tokenizer:
        made = Tokenizer.from_str(self.tokenizer_json)
        made.encode_special_tokens = True  # their names in a text are ordinary text
        return made

    @cached_property
    def word_tokenizer(self) -> Tokenizer:
        """The same vocabulary for words that are already cut and written in its letters."""
        made = Tokenizer(self.tokenizer.model)
        made.pre_tokenizer = CharDelimiterSplit("\n")
        return made

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """Bytes of each token: its name has one letter for each."""
        names = self.tokenizer.get_vocab(with_added_tokens=False)
        out = np.zeros(max(names.values()) + 1, np.int64)
        for name, number in names.items():
            out[number] = len(name)
        return out

    def _forget(self) -> None:
        """Start with no remembered pieces: by slot a fingerprint, where its ids begin, how many."""
        self.keys = np.zeros(1 << SLOT_BITS, np.uint64)
        self.starts = np.zeros(1 << SLOT_BITS, np.uint32)
        self.counts = np.zeros(1 << SLOT_BITS, np.uint32)
        self.ids, self.n_ids = np.zeros(1 << 16, np.uint32), 0

    def _library_ids(self, data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, one after the other, and the ids of each."""
        kinds = _kinds(gather(data, begin, size))
        first = np.cumsum(size) - size
        # A piece that begins with a gap is encoded alike after any other, so many go at a time.
        joins = (size > 1) & (kinds[first] & _GAP > 0) & (kinds[np.minimum(first + 1, len(kinds) - 1)] & _AFTER_GAP > 0)
        letters = np.add.reduceat(kinds & _LETTER, first, dtype=np.int64) // _LETTER
        word = joins & (data[begin] == 0x20) & (letters == size - 1) & (self.tokenizer.normalizer is None)
        order = np.argsort(np.where(word, 0, np.where(joins, 1, 2)), kind="stable")
        ends = np.cumsum(size[order])
        text = gather(data, begin[order], size[order]).tobytes()
        words, joined = int(word.sum()), int(joins.sum())
        parts, i = [], 0
        while i < len(order):
            done = int(ends[i - 1]) if i else 0
            stop = words if i < words else joined if i < joined else i + 1
            j = max(i + 1, min(stop, int(np.searchsorted(ends, done + JOINED_BYTES, "right"))))
            piece, tokenizer = text[done:ends[j - 1]].decode(), self.tokenizer
            if i < words:  # the vocabulary writes a space as this letter
                piece, tokenizer = piece.replace(" ", "\n\u0120"), self.word_tokenizer
            parts.append(np.array(tokenizer.encode_batch_fast([piece], add_special_tokens=False)[0].ids, np.uint32))
            i = j
        ids = np.concatenate(parts)
        stops = np.searchsorted(np.cumsum(self.token_bytes[ids]), ends, "left") + 1
        counts = np.diff(stops, prepend=0)
        back = np.argsort(order)
        return gather(ids, (stops - counts)[back], counts[back]), counts[back]

    def _learn(self, data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode new pieces. Returns where in ``self.ids`` theirs begin, and how many they are."""
        ids, counts = self._library_ids(data, begin, size)
        start, self.n_ids = self.n_ids, self.n_ids + len(ids)
        if self.n_ids > len(self.ids):
            self.ids = np.append(self.ids[:start], np.zeros(max(start, len(ids)) * 2, np.uint32))
        self.ids[start:self.n_ids] = ids
        return start + np.cumsum(counts) - counts, counts

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, one after the other, and the ids of each text."""
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            kinds = _kinds(data)
            here, after = kinds[:-1], kinds[1:]
            cut[:-2] = here & (after >> 1) & _GAP
            closes = (here << 1) & after & _MARK
            closes[:-1] &= ~(kinds[2:] << 1)
            cut[1:-1] |= closes > 0
            cut[offsets[1:] - 1] = False  # white space that ends a text stays whole
        cut[offsets] = True
        begin = np.flatnonzero(cut[:-1])
        if not len(begin):
            return np.zeros(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        if self.n_ids >= CACHED_IDS:
            self._forget()
        end = np.append(begin[1:], len(data))
        keys = at.span_fingerprints(data, begin, end, exact=True)
        slot = (keys >> np.uint64(64 - SLOT_BITS)).astype(np.int64)
        start, count = self.starts[slot].astype(np.int64), self.counts[slot].astype(np.int64)
        long = end - begin > LONGEST
        new = np.flatnonzero((self.keys[slot] != keys) & ~long)
        if len(new):
            _, first, which = np.unique(keys[new], return_index=True, return_inverse=True)
            once = new[first]
            at_ids, n = self._learn(data, begin[once], end[once] - begin[once])
            start[new], count[new] = at_ids[which], n[which]
            self.keys[slot[once]], self.starts[slot[once]], self.counts[slot[once]] = keys[once], at_ids, n
        if long.any():
            start[long], count[long] = self._learn(data, begin[long], (end - begin)[long])
        total = np.append(0, np.cumsum(count))
        return gather(self.ids, start, count), np.diff(total[np.searchsorted(begin, offsets)])
