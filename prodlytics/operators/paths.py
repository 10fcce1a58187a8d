"""Common orders in which editor features are used within a day."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prodlytics.functions.timecols import timestamp_utc_day
from prodlytics.sources.warehouse import kept

SHARED_DEVICE = "0" * 32  # sent by many machines
LEAST_SHARE = 0.001


def feature_sequences(log: DataFrame) -> DataFrame:
    """``items`` of every device and UTC day in the order of their use.

    Events with the same time and item count once; those of one time stand in text order.
    """
    events = (log.where("logtype in ('screen', 'export') and logitem is not null and log_time is not null")
              .where(F.col("devid") != SHARED_DEVICE)
              .select("product", "platform", "devid", "log_time", "logitem"))
    return (events.groupBy("product", "platform", "devid", timestamp_utc_day("log_time").alias("day"))
            .agg(F.array_sort(F.collect_set(F.struct("log_time", "logitem")))["logitem"].alias("items"))
            .select("items"))


class Uses:
    """Where each item stands in one sequence."""

    def __init__(self, items: list[str], wanted: set[str]):
        self.places: dict[str, list[int]] = {}
        for i, item in enumerate(items):
            if item in wanted:
                self.places.setdefault(item, []).append(i)

    def pairs(self) -> Iterable[tuple[str, str]]:
        """Every ``(a, b)`` with an ``a`` before a ``b``."""
        for a, at_a in self.places.items():
            for b, at_b in self.places.items():
                if at_a[0] < at_b[-1]:
                    yield a, b

    def triples(self, pairs: set[tuple[str, str]]) -> Iterable[tuple[str, str, str]]:
        """Every ``(a, b, c)`` in this order, made of ``pairs`` only."""
        for a, b in self.pairs():
            if (a, b) in pairs:
                at_b = self.places[b]
                place = at_b[bisect_right(at_b, self.places[a][0])]  # the first b after the first a
                for c, at_c in self.places.items():
                    if place < at_c[-1] and (b, c) in pairs and (a, c) in pairs:
                        yield a, b, c


def _counted(sequences: DataFrame, paths: Callable[[list[str]], Iterable[tuple[str, ...]]], least: float) -> DataFrame:
    """Paths that at least ``least`` sequences hold; each task adds up its own before the shuffle."""
    def run(batches):
        held = Counter()
        for batch in batches:
            for items in batch.column(0).to_pylist():
                held.update(paths(items))
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.list_(pa.string())),
                                          pa.array(list(held.values()), pa.int64())], ["path", "n"])
    return (sequences.mapInArrow(run, "path array<string>, n long").groupBy("path")
            .agg(F.sum("n").alias("sequences")).where(F.col("sequences") >= least))


def common_paths(log: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Paths of two or three items that at least ``least_share`` of all sequences hold.

    A sequence holds a path if the items occur in this order, with or without others between.
    Paths are built up from common parts: a path can only be common if each of its items and
    pairs is. At most ``1 / least_share`` times the mean number of items or pairs in a
    sequence are common, so the lists that tasks receive do not grow with the log.
    """
    sequences = kept(feature_sequences(log), "feature-sequences")
    total = sequences.count()
    least = least_share * total - 1e-9 * total
    items = {r.path[0] for r in _counted(sequences, lambda s: ((i,) for i in set(s)), least).collect()}
    pairs = kept(_counted(sequences, lambda s: Uses(s, items).pairs(), least), "feature-pairs")
    common = {tuple(r.path) for r in pairs.collect()}
    triples = _counted(sequences, lambda s: Uses(s, items).triples(common), least)
    item = lambda i: F.get("path", F.lit(i - 1)).alias(f"item_{i}")
    return pairs.union(triples).select(item(1), item(2), item(3), "sequences",
                                       (F.col("sequences") / max(total, 1)).alias("share"))
