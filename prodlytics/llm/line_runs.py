"""Delete later copies of line runs that repeat anywhere in the corpus.

Every text is a sequence of line ids. Fingerprints of runs of lines come from doubling: the
one of the 2n lines from a position is made from those of the n lines there and of the n
lines after them. Deletion asks which runs are equal and never which one sorts first, so
no suffix array is sorted, and a doubling step needs no exchange, however many documents
there are.

Two kinds of runs are compared: the shortest one of at least ``min_words`` words that
starts at each line, and the shortest one that ends with it. An equal pair of fingerprints that
together span its lines finds the copies of a run, and the first in document order stays.
A line of a longer repeated run has ``min_words`` words from there to the run's end, or
else the shortest run that ends where the long one does holds it. So the union of both
kinds is exactly the later copies of the maximal repeated runs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prodlytics.llm import arrow_text as at
from prodlytics.sources.tables import table_path

MIN_WORDS = 50

_A, _B = np.uint64(0x9FB21C651E98DF25), np.uint64(0xC2B2AE3D27D4EB4F)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return at.mixed(a * _A + b * _B + np.uint64(1))


def run_keys(data: np.ndarray, offsets: np.ndarray, min_words: int = MIN_WORDS):
    """Shortest runs of at least ``min_words`` words from and up to every line of a block of texts.

    Returns the text number, first line, line after the last, and two 64-bit keys that
    are equal for equal runs. Each run is returned once. Empty lines neither start, end
    nor break a run.
    """
    begin, end, before = at.spans(data, offsets, at.LINE)
    word, _, _ = at.spans(data, offsets, at.SPACE_WORD)
    feeds = np.flatnonzero(data == 0x0A)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(before))
    line = np.searchsorted(feeds, begin) - np.searchsorted(feeds, offsets[text])
    total = np.append(np.searchsorted(word, begin), len(word))
    stop = np.searchsorted(total, total[:-1] + min_words)  # the line after the run from each line
    start = np.searchsorted(total, total[1:] - min_words, "right") - 1  # of the run up to each line
    from_line = np.flatnonzero(stop <= before[text + 1])
    up_to = np.flatnonzero(start >= before[text])
    up_to = up_to[stop[start[up_to]] != up_to + 1]
    at_line = np.concatenate([from_line, start[up_to]])
    last = np.concatenate([stop[from_line] - 1, up_to])
    n = last + 1 - at_line
    keys = []
    for exact in (True, False):
        rank = at.span_fingerprints(data, begin, end, exact)
        key = np.zeros(len(at_line), np.uint64)
        step = 1
        while True:
            now = np.flatnonzero((n >= step) & (n < 2 * step))
            key[now] = _joined(rank[at_line[now]], rank[at_line[now] + n[now] - step])
            if not (n >= 2 * step).any():
                break
            rank = np.append(_joined(rank[:-step], rank[step:]), np.zeros(step, np.uint64))
            step *= 2
        keys.append(_joined(key, n.astype(np.uint64)).view(np.int64))
    return text[at_line], line[at_line], line[last] + 1, *keys


def _runs(docs: DataFrame, text: str, min_words: int) -> DataFrame:
    """One row for every shortest run: ``id``, ``print`` of its text, lines and keys."""
    schema = docs.select("id", "print").schema.add("first", "integer").add("end", "integer") \
        .add("key", "long").add("key2", "long")

    def emit(batches):
        for batch in batches:
            for rows, data, offsets in at.text_blocks(batch.column(text)):
                row, *made = run_keys(data, offsets, min_words)
                row = pa.array(row + rows.start)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(row), batch.column("print").take(row),
                     *(pa.array(m, t) for m, t in zip(made, [pa.int32()] * 2 + [pa.int64()] * 2))],
                    schema.names)

    return docs.select("id", "print", text).mapInArrow(emit, schema)


def later_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 min_words: int = MIN_WORDS) -> DataFrame:
    """Line ranges to delete: ``id``, ``print`` (fingerprint of the text), ``runs``.

    Copies are ordered by document id and line; documents without an id come last.
    ``runs`` holds disjoint ranges of line numbers, ``first`` up to but without ``end``.
    """
    own = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("print"),
                      F.col(text).alias("body"))
    runs = _runs(own, "body", min_words)
    place = F.struct(F.isnull("id").alias("none"), "id", "print", "first")
    repeated = (runs.groupBy("key", "key2").agg(F.min(place).alias("kept"), F.count("*").alias("n"))
                .where("n > 1").drop("n"))
    copies = runs.join(repeated, ["key", "key2"]).where(place != F.col("kept"))
    in_text = Window.partitionBy("id", "print").orderBy("first", "end")
    reach = F.max("end").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    return (copies.select("id", "print", "first", "end",
                          F.when(F.col("first") <= reach, 0).otherwise(1).alias("new"))
            .withColumn("run", F.sum("new").over(in_text))
            .groupBy("id", "print", "run").agg(F.min("first").alias("first"), F.max("end").alias("end"))
            .groupBy("id", "print").agg(F.sort_array(F.collect_list(F.struct("first", "end"))).alias("runs")))


def delete_repeated_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                         min_words: int = MIN_WORDS, name: str = "deleted") -> DataFrame:
    """``docs`` without later copies of repeated line runs, and what was deleted.

    ``text`` loses the lines; the new column ``name`` lists their ranges (empty where
    nothing was deleted). Runs of under ``min_words`` words stay wherever they repeat.
    Null and empty texts are left as they are; a text that only repeats others becomes
    empty. Rows that repeat both id and text are one document and are treated alike.
    """
    name = at.free_name(docs, name)
    found = later_copies(docs, doc_id, text, min_words)
    lines = F.split(F.col(f"d.{text}"), "\n")
    runs = F.col("f.runs")
    none = F.array(F.struct(F.lit(0).alias("first"), F.lit(0).alias("end")))
    stop = F.concat(F.transform(runs, lambda r: r["first"]), F.array(F.size(lines)))
    kept = F.flatten(F.zip_with(
        F.concat(F.array(F.lit(0)), F.transform(runs, lambda r: r["end"])), stop,
        lambda a, b: F.slice(lines, a + 1, b - a)))
    joined = docs.alias("d").join(found.alias("f"), F.col(f"d.{doc_id}").eqNullSafe(F.col("f.id"))
                                  & (F.xxhash64(f"d.{text}") == F.col("f.print")), "left")
    return joined.select(*(
        F.when(runs.isNull(), F.col(f"d.{c}")).otherwise(F.array_join(kept, "\n")).alias(c)
        if c == text else F.col(f"d.`{c}`") for c in docs.columns),
        F.coalesce(runs, F.slice(none, 1, 0)).alias(name))


def repeated_line_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the runs of at least 50 words that an earlier one holds."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    return delete_repeated_runs(docs).select(
        "doc_id", F.aggregate("deleted", F.lit(0), lambda s, r: s + r["end"] - r["first"])
        .alias("n_deleted_lines"), "deleted", "text")
