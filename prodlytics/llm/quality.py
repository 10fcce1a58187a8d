"""Score text quality from trusted good documents and unlabelled web text.

Bad examples are rarely collected, so the classifier learns from positives and
unlabelled rows only. The share of good text among the unlabelled (the class prior) is
estimated first, then a logistic model minimises the non-negative unbiased risk: what
unlabelled rows cost as negatives, less what the good ones among them cost, and never
less than nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prodlytics.llm import arrow_text as at
from prodlytics.sources.tables import table_path

SAMPLE_ROWS = 15_000  # rows of each kind, positive and unlabelled, that a model is fitted on
THRESHOLD = 0.3

_SYMBOLS = [ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]


def _bytes_in(codes) -> np.ndarray:
    table = np.zeros(256, np.uint8)
    table[list(codes)] = 1
    return table


_CLASSES = [_bytes_in(c) for c in (range(65, 91), range(97, 123), range(48, 58), _SYMBOLS, [124],
                                   [46, 44, 59, 58], [10], range(128, 256))]


def features(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Shares of kinds of characters and words in each text: one row per text."""
    size = np.maximum(np.diff(offsets), 1)
    counts = []
    for table in _CLASSES:
        mask = np.frombuffer(data.tobytes().translate(table.tobytes()), np.uint8)
        sums = np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])
        counts.append(sums[offsets[1:]] - sums[offsets[:-1]])
    upper, lower, digit, symbol, bar, stop, feed, beyond = counts
    begin, end, before = at.spans(data, offsets, at.SPACE_WORD)
    word = at.span_fingerprints(data, begin, end)
    n = np.diff(before)
    some = np.maximum(n, 1)
    text = np.repeat(np.arange(len(n)), n)
    per_text = lambda mask, of: np.bincount(of[mask], minlength=len(n)) / some
    again = np.append(False, (word[1:] == word[:-1]) & (text[1:] == text[:-1]))[:len(word)]
    order = np.lexsort((word, text))
    new = np.append(True, (word[order][1:] != word[order][:-1]) | (text[order][1:] != text[order][:-1]))[:len(word)]
    distinct = np.bincount(text[order][new], minlength=len(n))
    length = end - begin
    shares = np.column_stack([
        upper / np.maximum(upper + lower, 1), digit / size, symbol / some, bar / some, stop / some,
        feed / some, beyond / size, per_text(again, text), per_text(length <= 3, text),
        per_text(length > 12, text), np.log1p(distinct) / np.log1p(some)])
    return np.column_stack([shares, np.sqrt(shares), np.log1p(n), size / some / 10, n == 0])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _descend(x: np.ndarray, slope, steps: int = 600, rate: float = 0.05, ridge: float = 1e-4) -> np.ndarray:
    """Adam on a linear model; ``slope`` gives the risk's derivative at each row's output."""
    w, m, v = (np.zeros(x.shape[1]) for _ in range(3))
    for t in range(1, steps + 1):
        g = x.T @ slope(x @ w) + ridge * w
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of positives among the unlabelled, from scores of both.

    Above a cut-off that only positives pass, the shares of both groups that pass stand in
    that ratio. The cut-off is the one with the lowest upper confidence bound.
    """
    cuts = np.quantile(positive, np.linspace(0.02, 0.98, 97))
    p = np.array([(positive >= c).mean() for c in cuts])
    u = np.array([(unlabelled >= c).mean() for c in cuts])
    slack = np.sqrt(np.log(40) / 2 / len(unlabelled)) + np.sqrt(np.log(40) / 2 / len(positive))
    k = int(((u + slack) / p).argmin())
    return float(np.clip(u[k] / p[k], 0.02, 0.98))


class QualityModel:
    """Linear model over standardised features; calling it gives the chance of good text."""

    def __init__(self, positive: np.ndarray, unlabelled: np.ndarray):
        both = np.concatenate([positive, unlabelled])
        self.mean = both.mean(0) if len(both) else np.zeros(1)
        self.scale = both.std(0) + 1e-3 if len(both) else np.ones(1)
        self.prior, self.weights = 0.5, None
        if not len(positive) or not len(unlabelled):
            return
        n, x = len(positive), self._inputs(both)
        share = np.where(np.arange(len(x)) < n, 0.5 / n, 0.5 / (len(x) - n))
        known = np.arange(len(x)) < n
        w = _descend(x, lambda out: share * (_sigmoid(out) - known), 300)
        self.prior = prior = class_prior(x[:n] @ w, x[n:] @ w)

        def slope(out):
            p = _sigmoid(out)
            as_bad = np.logaddexp(0, out)  # each row's cost as an example of bad text
            rest = as_bad[n:].mean() - prior * as_bad[:n].mean()
            good = prior * (p[:n] - 1) / n
            if rest < 0:  # overfitted: climb back until the risk of bad text is not negative
                return np.concatenate([prior * p[:n] / n, -p[n:] / (len(x) - n)])
            return np.concatenate([good - prior * p[:n] / n, p[n:] / (len(x) - n)])
        self.weights = _descend(x, slope)

    def _inputs(self, rows: np.ndarray) -> np.ndarray:
        return np.column_stack([np.clip((rows - self.mean) / self.scale, -6, 6), np.ones(len(rows))])

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        if self.weights is None:
            return np.full(len(rows), self.prior)
        return _sigmoid(self._inputs(rows) @ self.weights)


def _sampled_features(docs: DataFrame, ids: DataFrame, doc_id: str, text: str) -> np.ndarray:
    def run(batches):
        for batch in batches:
            for _, data, offsets in at.text_blocks(batch.column(0)):
                rows = features(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [at.list_array(rows.ravel(), np.full(len(rows), rows.shape[1]))], ["x"])
    rows = docs.join(F.broadcast(ids), doc_id, "left_semi").select(text).mapInArrow(run, "x array<double>")
    values = rows.toArrow()["x"].combine_chunks().flatten().to_numpy()
    return values.reshape(-1, features(np.zeros(0, np.uint8), np.zeros(2, np.int64)).shape[1])


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A fixed fifth of the documents, which no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def fit_quality_model(docs: DataFrame, good: DataFrame, known: DataFrame, doc_id: str = "doc_id",
                      text: str = "text", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn from the documents in ``good`` and from those not in ``known``.

    Both kinds are sampled by a hash of the id, ``sample_rows`` at most of each. Held-out
    documents are not used.
    """
    some = lambda ids: (ids.select(doc_id).where(~held_out(doc_id)).distinct()
                        .orderBy(F.xxhash64(doc_id), doc_id).limit(sample_rows))
    unlabelled = docs.select(doc_id).join(known.select(doc_id), doc_id, "left_anti")
    return QualityModel(_sampled_features(docs, some(good), doc_id, text),
                        _sampled_features(docs, some(unlabelled), doc_id, text))


def score_quality(docs: DataFrame, model: QualityModel, text: str = "text",
                  keep: list[str] | None = None, name: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``name`` that holds ``score``, 0 to 1.

    Null and empty texts are scored like any other, as texts without words. Rows are
    judged one by one and other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model = shared.value

        def score(texts: pa.Array) -> pa.StructArray:
            parts = [model(features(data, offsets)) for _, data, offsets in at.text_blocks(texts)]
            return pa.StructArray.from_arrays([pa.array(np.concatenate(parts))], ["score"])
        return score
    result = T.StructType([T.StructField("score", T.DoubleType())])
    return at.annotate(docs, text, result, start, at.free_name(docs, name), keep)


def trained_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model for ``docs`` from the labels ``doc_id``, ``quality`` (1: good)."""
    return fit_quality_model(docs, labels.where("quality = 1"), labels.where("quality is not null"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = spark.read.parquet(table_path(base_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(base_dir, "labels"))
    scored = score_quality(docs, trained_model(docs, labels), keep=["doc_id"])
    score = F.col("quality.score")
    return scored.select("doc_id", held_out().alias("held_out"), score.alias("score"),
                         (score >= THRESHOLD).cast("int").alias("predicted"))
