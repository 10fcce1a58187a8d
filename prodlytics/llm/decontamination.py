"""Find evaluation passages inside training documents.

A window is 13 consecutive words of a benchmark item, or the whole item if it is
shorter. A document word is hit when it lies inside any occurrence of a window.

The search is a prefix-filtered set join. Words are ordered by how rare they are in
the whole corpus; an occurrence of a window must contain the window's rarest word, so
that one word is the window's necessary prefix and the only one looked up. The word's
place in the window bounds where the window can lie (it must fit between the ends of
the text), and each place that is left is verified word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlytics.llm import arrow_text as at
from prodlytics.sources.tables import table_path

WINDOW = 13
BLOCK_CHARS = 16_000_000  # benchmark text that one broadcast index is made from

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_from", T.ArrayType(T.IntegerType(), False)),
    T.StructField("hit_to", T.ArrayType(T.IntegerType(), False)),
    T.StructField("item_ids", T.ArrayType(T.StringType(), False)),
])


def _words(data, offsets):
    begin, end, before = at.spans(data, offsets, at.ALNUM_WORD)
    return at.span_fingerprints(data, begin, end), before


def _repeat_ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """``first[i] .. first[i] + count[i] - 1`` for every i, one after the other."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - ends + count, count)


class WindowIndex:
    """Distinct windows of a block of items, found by their rarest word."""

    def __init__(self, ids: list[str | None], texts: list[str | None], size: int = WINDOW):
        number: dict[str | None, int] = {}
        item = np.array([number.setdefault(i, len(number)) for i in ids], np.int64)  # repeated ids are one item
        words, before = _words(*at.text_buffer(pa.array(texts, pa.large_string())))
        n = np.diff(before)
        length = np.minimum(n, size)
        count = np.where(n > 0, n - length + 1, 0)
        first = _repeat_ranges(before[:-1], count)
        length = np.repeat(length, count)
        cells = first[:, None] + np.arange(size)
        inside = np.arange(size) < length[:, None]
        window = np.zeros((len(first), size), np.uint64)
        window[inside] = words[cells[inside]]
        rows = np.column_stack([window, length.astype(np.uint64)])
        rows, which = np.unique(rows, axis=0, return_inverse=True)
        self.window, self.length = rows[:, :-1], rows[:, -1].astype(np.int64)
        owner = np.unique(np.column_stack([which.ravel(), np.repeat(item, count)]),
                          axis=0)
        self.owners = owner[:, 1]
        self.owner_from = np.searchsorted(owner[:, 0], np.arange(len(rows) + 1))
        self.ids = np.array(list(number), object)
        self.vocabulary = np.unique(words)

    def order_by_rarity(self, occurrences: np.ndarray) -> None:
        """Choose each window's rarest word, given how often each vocabulary word occurs."""
        word = np.searchsorted(self.vocabulary, self.window)
        often = occurrences[np.minimum(word, max(len(self.vocabulary) - 1, 0))]
        often = np.where(np.arange(self.window.shape[1]) < self.length[:, None],
                         often, np.iinfo(np.int64).max)
        self.place = often.argmin(1) if len(often) else np.zeros(0, np.int64)
        rare = np.take_along_axis(self.window, self.place[:, None], 1)[:, 0]
        self.by_word = np.argsort(rare, kind="stable")
        self.rare, first = np.unique(rare[self.by_word], return_index=True)
        self.rare_from = np.append(first, len(rare))

    def occurrences(self, words: np.ndarray, before: np.ndarray, seen: "WordSet"
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, first word and window number of every occurrence in a block of texts."""
        at_word, which = seen.find(words)
        n = self.rare_from[which + 1] - self.rare_from[which]
        window = self.by_word[_repeat_ranges(self.rare_from[which], n)]
        start = np.repeat(at_word, n) - self.place[window]
        text = np.searchsorted(before, np.repeat(at_word, n), "right") - 1
        fits = (start >= before[text]) & (start + self.length[window] <= before[text + 1])
        text, start, window = text[fits], start[fits], window[fits]
        for k in range(self.window.shape[1]):
            same = (k >= self.length[window]) | (
                words[np.minimum(start + k, len(words) - 1)] == self.window[window, k])
            text, start, window = text[same], start[same], window[same]
        return text, start, window


class WordSet:
    """Which words of a block belong to a small sorted set of fingerprints."""

    def __init__(self, sorted_words: np.ndarray):
        self.words = sorted_words
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[sorted_words & np.uint64(0xFFFFF)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``words`` that hold a member, and the member's number."""
        place = np.flatnonzero(self.maybe[words & np.uint64(0xFFFFF)])
        which = np.searchsorted(self.words, words[place])
        known = which < len(self.words)
        known[known] = self.words[which[known]] == words[place[known]]
        return place[known], which[known]


def _count_words(docs: DataFrame, text: str, vocabulary: np.ndarray) -> np.ndarray:
    """Occurrences of each vocabulary word in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        seen = WordSet(shared.value)
        total = np.zeros(len(seen.words), np.int64)
        for batch in batches:
            for _, data, offsets in at.text_blocks(batch.column(0)):
                total += np.bincount(seen.find(_words(data, offsets)[0])[1],
                                     minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["word", "n"])

    counts = (docs.select(text).mapInArrow(count, "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(len(vocabulary), np.int64)
    out[counts["word"].to_numpy(np.int64)] = counts["n"].to_numpy(np.int64)
    return out


def _merged(text: np.ndarray, first: np.ndarray, last: np.ndarray, n: int):
    """Union of half-open word ranges within each text, and the ranges per text."""
    order = np.lexsort((last, first, text))
    text, first, last = text[order], first[order], last[order]
    far = np.int64(1) << 32
    reach = np.maximum.accumulate(last + text * far)
    new = np.ones(len(text), bool)
    new[1:] = first[1:] + text[1:] * far > reach[:-1]
    start = np.flatnonzero(new)
    end = np.append(start[1:], len(text))[:len(start)] - 1
    return (first[start].astype(np.int32), (reach[end] - text[end] * far).astype(np.int32),
            np.bincount(text[start], minlength=n))


def _finder(index_of):
    def start():
        index: WindowIndex = index_of.value
        seen = WordSet(index.rare)

        def find(texts: pa.Array) -> pa.StructArray:
            parts = []
            for _, data, offsets in at.text_blocks(texts):
                words, before = _words(data, offsets)
                n = len(offsets) - 1
                text, first, window = index.occurrences(words, before, seen)
                own = first - before[text]
                a, b, spans = _merged(text, own, own + index.length[window], n)
                owners = index.owner_from[window + 1] - index.owner_from[window]
                pairs = np.unique(np.repeat(text, owners) * len(index.ids) + index.owners[
                    _repeat_ranges(index.owner_from[window], owners)])
                item = index.ids[pairs % len(index.ids)] if len(pairs) else np.zeros(0, object)
                known = np.array([i is not None for i in item], bool)
                items = np.bincount(pairs[known] // max(len(index.ids), 1), minlength=n)
                parts.append(pa.StructArray.from_arrays([
                    pa.array(np.diff(before)), at.list_array(a, spans), at.list_array(b, spans),
                    at.list_array(pa.array(item[known], pa.string()), items)], FOUND.names))
            return pa.concat_arrays(parts)
        return find
    return start


def find_benchmark_passages(docs: DataFrame, items: DataFrame, text: str = "text",
                            item_id: str = "item_id", item_text: str = "text",
                            size: int = WINDOW, keep: list[str] | None = None,
                            name: str = "found") -> DataFrame:
    """``docs`` with a struct column ``name``: its words, hit word ranges and item ids.

    The item table is a stated query set. It is indexed in blocks of about
    ``BLOCK_CHARS`` characters, each broadcast, so any number of items can be used.
    Null, empty and wordless texts have no words and no hits; wordless items have no
    window. Items with a null id mark words but are not listed. Repeated rows are
    judged one by one; other columns, whatever their names, pass through.
    """
    blocks = 1 + (items.agg(F.sum(F.length(item_text))).first()[0] or 0) // BLOCK_CHARS
    keep = docs.columns if keep is None else keep
    out, made = docs, []
    for b in range(blocks):
        part = items.where(F.pmod(F.xxhash64(item_text), F.lit(blocks)) == b)
        rows = part.select(F.col(item_id).cast("string"), item_text).collect()
        index = WindowIndex([r[0] for r in rows], [r[1] for r in rows], size)
        index.order_by_rarity(_count_words(docs, text, index.vocabulary)
                              if len(index.vocabulary) else np.zeros(1, np.int64))
        made.append(at.free_name(out, name))
        last = b == blocks - 1
        out = at.annotate(out, text, FOUND,
                          _finder(docs.sparkSession.sparkContext.broadcast(index)),
                          made[-1], [*keep, *made[:-1]] if last else None)
    if blocks == 1:
        return out
    ranges = F.array_sort(F.flatten(F.array(*(
        F.arrays_zip(F.col(m)["hit_from"].alias("a"), F.col(m)["hit_to"].alias("b"))
        for m in made))))
    return (out.withColumn(made[0], F.struct(
        F.col(made[0])["n_words"].alias("n_words"), *_union_columns(ranges),
        F.array_distinct(F.flatten(F.array(*(F.col(m)["item_ids"] for m in made))))
        .alias("item_ids"))).drop(*made[1:]))


def _union_columns(ranges: F.Column) -> list[F.Column]:
    """Disjoint ranges from sorted ones: each range counts only beyond those before it."""
    empty = F.from_json(F.lit('{"reach":0,"a":[],"b":[]}'),
                        "struct<reach:int,a:array<int>,b:array<int>>")
    folded = F.aggregate(ranges, empty, lambda s, r: F.when(r["b"] <= s["reach"], s).otherwise(
        F.struct(r["b"].alias("reach"),
                 F.concat(s["a"], F.array(F.greatest(r["a"], s["reach"]))).alias("a"),
                 F.concat(s["b"], F.array(r["b"])).alias("b"))))
    return [folded["a"].alias("hit_from"), folded["b"].alias("hit_to")]


def contamination(docs: DataFrame, found: str = "found") -> dict[str, F.Column]:
    """Figures of one document from :func:`find_benchmark_passages`.

    A document is contaminated when at least a twentieth of its words are hit.
    """
    f = F.col(found)
    n_hit = F.aggregate(F.zip_with(f["hit_from"], f["hit_to"], lambda a, b: b - a),
                        F.lit(0).cast("long"), lambda s, x: s + x)
    return {
        "n_words": f["n_words"], "n_hit": n_hit,
        "n_items": F.size(f["item_ids"]).cast("long"),
        "items_sha256": F.sha2(F.concat_ws(",", F.array_sort(f["item_ids"])), 256),
        "contaminated": (n_hit > 0) & (20 * n_hit >= f["n_words"]),
    }


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark items, and which items."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    items = spark.read.parquet(table_path(base_dir, "benchmark"))
    found = find_benchmark_passages(docs, items, keep=["doc_id"])
    return found.select("doc_id", *(c.alias(n) for n, c in contamination(found).items()))
