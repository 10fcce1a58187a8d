"""Find licence notices in documents, whole or in part, and say which licence they name.

A generalised suffix automaton of the notices' words reads every document once. After
each word it knows the longest run of words up to there that stands in some notice
(the matching statistics). Runs that cannot grow are chained: a chain takes runs in
the order of one notice, so a notice that was reflowed, shortened or edited in places
is still recognised by the share of its words that the chain covers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlytics.llm import arrow_text as at
from prodlytics.llm.decontamination import WordSet
from prodlytics.llm.license_texts import NOTICES, PHRASES
from prodlytics.sources.tables import table_path

MIN_MATCH = 3  # words of the shortest run that can join a chain
MIN_COVER = 0.6  # share of a notice that a chain must cover
MAX_GAP = 30  # words between two runs of one chain

SPAN = T.StructType([
    T.StructField("label", T.StringType()), T.StructField("first", T.LongType()),
    T.StructField("last", T.LongType()), T.StructField("cover", T.DoubleType())])
FOUND = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("n_base", T.LongType()),
    T.StructField("first_word", T.LongType()), T.StructField("last_word", T.LongType()),
    T.StructField("base_labels", T.ArrayType(T.StringType())),
    T.StructField("spans", T.ArrayType(SPAN))])


class SuffixAutomaton:
    """Every run of words of several texts; a state knows where its runs end in each."""

    def __init__(self, texts: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.length, self.link = [0], [-1]
        self.ends: list[dict[int, int]] = [{}]  # text number -> word after the run
        for number, words in enumerate(texts):
            state = 0
            for end, word in enumerate(words, 1):
                state = self._extend(state, word)
                self.ends[state].setdefault(number, end)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__, reverse=True):
            for number, end in self.ends[state].items():
                self.ends[self.link[state]].setdefault(number, end)

    def _add(self, length: int, edges: dict[int, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: int) -> int:
        """The state after ``word`` that stands for runs no longer than ``state`` + 1."""
        target = self.next[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._add(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._add(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def longest_runs(self, words: list[int], least: int) -> list[tuple[int, int, int]]:
        """``(word after the run, words in it, state)`` for runs that cannot grow."""
        out, state, size = [], 0, 0
        for i, word in enumerate(words):
            if word not in self.next[state]:
                if size >= least:
                    out.append((i, size, state))
                while state > 0 and word not in self.next[state]:
                    state = self.link[state]
                    size = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                size += 1
        if size >= least:
            out.append((len(words), size, state))
        return out


def chains(runs: list[tuple[int, int, int]], gap: int = MAX_GAP) -> list[tuple[int, int, int]]:
    """Join runs ``(first word, place in the notice, words)`` of one notice, in its order.

    Returns ``(first word, word after the last, notice words covered)`` of each chain. A run
    goes on from the one before it, at most ``gap`` words back, that gives the chain the
    most covered words; so a phrase that also stands elsewhere in the notice breaks no chain.
    No run is in two chains; those that cover most are taken first.
    """
    covered, before = [], []
    near = 0
    for i, (first, place, size) in enumerate(runs):
        while runs[near][0] + runs[near][2] + gap < first:
            near += 1
        best, link = size, -1
        for j in range(near, i):
            new = min(size, place + size - runs[j][1] - runs[j][2])
            if new > 0 and covered[j] + new > best:
                best, link = covered[j] + new, j
        covered.append(best)
        before.append(link)
    out, used = [], [False] * len(runs)
    for i in sorted(range(len(runs)), key=lambda k: (-covered[k], k)):
        path = [i]
        while before[path[-1]] >= 0:
            path.append(before[path[-1]])
        if not any(used[k] for k in path):
            for k in path:
                used[k] = True
            out.append((runs[path[-1]][0], max(runs[k][0] + runs[k][2] for k in path), covered[i]))
    return sorted(out)


class LicenseScanner:
    """Scan blocks of texts; holds the automaton and the phrases."""

    def __init__(self, notices: list[tuple[str, str]], phrases: dict[str, str]):
        words = [self._words(text) for _, text in notices]
        self.labels = [label for label, _ in notices]
        self.known = np.unique(np.concatenate(words))
        self.sizes = [len(w) for w in words]
        self.least = min(MIN_MATCH, *self.sizes)
        self.automaton = SuffixAutomaton([np.searchsorted(self.known, w).tolist() for w in words])
        self.seen = WordSet(self.known)
        self.phrases = [(label, self._words(text)) for label, text in phrases.items()]

    @staticmethod
    def _words(text: str) -> np.ndarray:
        data, offsets = at.text_buffer(pa.array([text]))
        begin, end, _ = at.spans(data, offsets, at.ALNUM_WORD)
        return at.span_fingerprints(data, begin, end)

    def spans(self, words: np.ndarray, before: np.ndarray) -> dict[int, list[dict]]:
        """Covered notice spans by text number."""
        place, which = self.seen.find(words)
        text = np.searchsorted(before, place, "right") - 1
        cut = np.flatnonzero((np.diff(place) != 1) | (np.diff(text) != 0)) + 1
        first = np.concatenate([[0], cut]).astype(np.int64)
        last = np.append(cut, len(place))
        by_notice: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
        for a, b in zip(first[last - first >= self.least], last[last - first >= self.least]):
            t = int(text[a])
            start = int(place[a] - before[t])
            for end, size, state in self.automaton.longest_runs(which[a:b].tolist(), self.least):
                for number, stop in self.automaton.ends[state].items():
                    by_notice.setdefault((t, number), []).append((start + end - size, stop - size, size))
        out: dict[int, list[dict]] = {}
        for (t, number), runs in sorted(by_notice.items()):
            for begin, end, cover in chains(runs):
                if cover >= MIN_COVER * self.sizes[number]:
                    out.setdefault(t, []).append({
                        "label": self.labels[number], "first": begin, "last": end - 1,
                        "cover": min(1.0, cover / self.sizes[number])})
        return out

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        parts = []
        for _, data, offsets in at.text_blocks(texts):
            begin, end, before = at.spans(data, offsets, at.ALNUM_WORD)
            words = at.span_fingerprints(data, begin, end)
            n = len(offsets) - 1
            count = np.zeros(n, np.int64)
            first, last = np.full(n, np.iinfo(np.int64).max), np.full(n, -1)
            labels: list[list[str]] = [[] for _ in range(n)]
            for label, phrase in self.phrases:
                start = np.flatnonzero(words[:max(0, len(words) - len(phrase) + 1)] == phrase[0])
                for k in range(1, len(phrase)):
                    start = start[words[start + k] == phrase[k]]
                text = np.searchsorted(before, start, "right") - 1
                inside = start + len(phrase) <= before[text + 1]
                text, start = text[inside], start[inside] - before[text[inside]]
                count += np.bincount(text, minlength=n)
                np.minimum.at(first, text, start)
                np.maximum.at(last, text, start)
                for t in np.unique(text):
                    labels[t].append(label)
            none = count == 0
            spans = self.spans(words, before)
            parts.append(pa.StructArray.from_arrays([
                pa.array(np.diff(before)), pa.array(count), pa.array(first, mask=none),
                pa.array(last, mask=none), pa.array(labels, pa.list_(pa.string())),
                pa.array([spans.get(t, []) for t in range(n)], at.to_arrow_type(FOUND["spans"].dataType))],
                FOUND.names))
        return pa.concat_arrays(parts)


def scan_licenses(docs: DataFrame, text: str = "text", notices: list[tuple[str, str]] = NOTICES,
                  phrases: dict[str, str] = PHRASES, keep: list[str] | None = None,
                  name: str = "licenses") -> DataFrame:
    """``docs`` with a struct column ``name``: phrase places and covered notice spans.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell where a licence
    is named outright; ``spans`` lists notices of which at least ``MIN_COVER`` is there,
    with their first and last word and the share covered. Null and empty texts have no
    words and no licences. Rows are judged one by one and other columns pass through.
    """
    return at.annotate(docs, text, FOUND, lambda: LicenseScanner(notices, phrases),
                       at.free_name(docs, name), keep)


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences that every document names or quotes, with a confidence."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    found = scan_licenses(docs, keep=["doc_id"])
    lic = F.col("licenses")
    spans = lic["spans"]
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id", lic["n_words"].alias("n_words"), lic["n_base"].alias("n_base"),
        lic["first_word"].alias("first_word"), lic["last_word"].alias("last_word"),
        joined(lic["base_labels"]).alias("base_labels"),
        joined(F.concat(lic["base_labels"], spans["label"])).alias("labels"),
        F.when(lic["n_base"] > 0, 1.0).otherwise(
            F.coalesce(F.array_max(spans["cover"]), F.lit(0.0))).alias("score"),
        spans.alias("spans"))
