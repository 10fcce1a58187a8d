"""The prefix trie of conversations: which openings many conversations share.

Every distinct opening of d turns is a node. Training on packed trees instead of single
conversations processes the turns of a node once, so the trie tells how many words that saves.

Conversations are sorted by their turns, which brings equal openings together. Two
neighbours share a certain number of first turns, the edge between them. Taken from the
deepest edge to the shallowest, a union-find merges the components at both ends of each
edge, and every merge is the branching node at that depth. Each partition of the sorted
conversations builds its own forest this way. Nodes that reach over a partition's
border are the openings that its first or last conversation shares with the neighbour beyond.
They alone are merged across partitions, by adding up their counts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prodlytics.llm.components import stored
from prodlytics.session import checkpoint_root
from prodlytics.sources.tables import table_path

KEY = 16  # bytes that stand for a turn
PIECE = 1 << 16  # member ids in one row of a list that is cut into pieces
EMPTY = hashlib.sha256(b"").hexdigest()

NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string, open_key binary, parent_key binary, part int, ends array<long>")
_ARROW = pa.schema([
    *((c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                "saved_tokens")),
    ("ends_sha256", pa.string()), ("open_key", pa.binary()), ("parent_key", pa.binary()),
    ("part", pa.int32()), ("ends", pa.list_(pa.int64()))])


def turn_sequences(turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text") -> DataFrame:
    """One row per conversation: ``conv_id`` and ``steps``, its turns as ``key`` and ``words``.

    Turns stand in order of ``turn``, nulls first; equal ones in order of their role and text.
    A null role or text counts as empty. Texts are reduced to a key of 16 bytes before any
    row is moved. Rows without a conversation id are left out; repeated rows are turns too.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role, text))
    key = F.substring(F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)), 1, KEY)
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long")
    step = F.struct(F.col(turn).alias("turn"), role.alias("role"), F.sha2(text, 256).alias("tie"),
                    key.alias("key"), words.alias("words"))
    return (turns.where(F.col(conv_id).isNotNull()).groupBy(F.col(conv_id).cast("long").alias("conv_id"))
            .agg(F.sort_array(F.collect_list(step)).alias("steps"))
            .select("conv_id", F.transform("steps", lambda s: F.struct(s["key"], s["words"])).alias("steps")))


def shared_turns(paths: list[bytes]) -> np.ndarray:
    """Number of first turns that each path shares with the one before it; nothing for the first."""
    size = np.array([len(p) // KEY for p in paths])
    starts = np.concatenate([[0], np.cumsum(size)])
    keys = np.frombuffer(b"".join(paths), f"V{KEY}").view(np.uint64).reshape(-1, 2)
    both = np.minimum(size[1:], size[:-1])
    edge = np.repeat(np.arange(len(both)), both)
    place = np.arange(len(edge)) - np.repeat(np.cumsum(both) - both, both)
    differ = (keys[starts[edge] + place] != keys[starts[edge + 1] + place]).any(1)
    out = both.copy()
    np.minimum.at(out, edge[differ], place[differ])
    return out


def _prefix_keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each opening of up to ``depth`` turns."""
    running = hashlib.blake2b(digest_size=KEY)
    out = [running.digest()]
    for i in range(depth):
        running.update(path[i * KEY:(i + 1) * KEY])
        out.append(running.digest())
    return out


class Forest:
    """The nodes of one partition's sorted conversations.

    ``before`` and ``after`` are the numbers of turns that the first and last conversation
    share with those beyond the partition, -1 where there are none.
    """

    def __init__(self, ids: list[int], paths: list[bytes], words: list[np.ndarray], before: int, after: int,
                 part: int = 0):
        n = len(ids)
        self.ids, self.part, self.before, self.after = ids, part, before, after
        self.first_keys = _prefix_keys(paths[0], before)
        self.last_keys = _prefix_keys(paths[-1], after)
        self.sums = [np.concatenate([[0], np.cumsum(w)]).tolist() for w in words]
        inner = shared_turns(paths)
        shared = [before, *inner.tolist(), after]
        self.rows: list[tuple] = []
        self.parent: list[int] = []  # row of each node's parent
        # A component is an interval of conversations; its values stand at its first one.
        self.depth = [len(p) // KEY for p in paths]
        self.last = list(range(n))
        self.least = list(ids)
        self.ending = [1] * n
        self.children = [0] * n
        self.leaves = [int(shared[i + 1] < self.depth[i]) for i in range(n)]
        self.saved = [0] * n
        self.waiting: list[list[int]] = [[] for _ in range(n)]
        root = list(range(n))
        self.saved_before = self.sums[0][max(before, 0)]

        for edge in np.argsort(-inner, kind="stable").tolist():
            right = edge + 1
            left = edge
            while root[left] != left:
                root[left] = root[root[left]]
                left = root[left]
            self._merge(left, right, shared[right])
            root[right] = left
        self._close(0, -1)

    def _merge(self, a: int, b: int, depth: int) -> None:
        """Join two neighbouring components in the node at ``depth``."""
        for x in (a, b):
            if self.depth[x] > depth:
                self._close(x, depth)
        if len(self.waiting[a]) < len(self.waiting[b]):
            self.waiting[a], self.waiting[b] = self.waiting[b], self.waiting[a]
        self.waiting[a] += self.waiting[b]
        self.waiting[b] = []
        self.last[a] = self.last[b]
        self.least[a] = min(self.least[a], self.least[b])
        self.ending[a] += self.ending[b]
        self.children[a] += self.children[b]
        self.leaves[a] += self.leaves[b]
        self.saved[a] += self.saved[b] + self.sums[b][depth]

    def _close(self, x: int, above: int) -> None:
        """Write the nodes of component ``x`` that are deeper than ``above``."""
        last, sums, convs = self.last[x], self.sums[x], self.last[x] - x + 1
        for depth in range(self.depth[x], above, -1):
            key, edges, saved, children = None, convs - 1, self.saved[x], self.children[x]
            if x == 0 and depth <= self.before:
                key, edges, saved = self.first_keys[depth], edges + 1, saved + self.saved_before
                children -= depth < self.before  # that child began in an earlier partition
            elif last == len(self.ids) - 1 and depth <= self.after:
                key = self.last_keys[depth]
            ends = self.ids[x:x + self.ending[x]]
            digest = None if key else hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else EMPTY
            for child in self.waiting[x]:
                self.parent[child] = len(self.rows)
            self.waiting[x] = [len(self.rows)]
            self.parent.append(-1)
            self.rows.append((self.least[x], depth, convs, children, self.leaves[x],
                              saved - edges * sums[max(depth - 1, 0)], digest, key, ends if key else None))
            self.ending[x], self.children[x] = 0, 1
        self.depth[x] = above

    def batches(self) -> Iterator[pa.RecordBatch]:
        """The nodes as Arrow rows. Long lists of member ids follow in rows of their own."""
        out = []
        for row, up in zip(self.rows, self.parent):
            least, depth, convs, children, leaves, saved, digest, key, ends = row
            above = self.rows[up] if up >= 0 else None
            known = above is not None and above[7] is None
            out.append((least, depth, above[0] if known else None, convs, children, leaves, saved, digest, key,
                        above[7] if above and not known else None, self.part, (ends or [])[:PIECE]))
            for i in range(PIECE, len(ends or []), PIECE):
                out.append((least, depth, None, 0, 0, 0, 0, None, key, None, self.part, ends[i:i + PIECE]))
            if len(out) >= PIECE:
                yield _batch(out)
                out = []
        yield _batch(out)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(_ARROW)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _ARROW)], schema=_ARROW)


def _build_forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held = [b for b in batches if b.num_rows]
    if not held:
        return
    rows = pa.Table.from_batches(held)
    words = [w.values.to_numpy() for w in rows["words"]]
    part, before, after = (rows[c][0].as_py() for c in ("part", "before", "after"))
    yield from Forest(rows["conv_id"].to_pylist(), rows["path"].to_pylist(), words, before, after, part).batches()


def _list_digests(pieces: DataFrame) -> DataFrame:
    """``open_key`` and the digest of its member ids, read piece by piece in ascending order."""
    def run(batches):
        key, running, first = None, None, True
        for batch in batches:
            done = []
            for k, ids in zip(batch.column("open_key").to_pylist(), batch.column("ends")):
                if k != key:
                    if key is not None:
                        done.append((key, running.hexdigest()))
                    key, running, first = k, hashlib.sha256(), True
                running.update(("" if first else ",").encode() + ",".join(map(str, ids.as_py())).encode())
                first = False
            yield _digests(done)
        if key is not None:
            yield _digests([(key, running.hexdigest())])

    def _digests(rows):
        return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.binary()),
                                           pa.array([r[1] for r in rows], pa.string())], ["open_key", "digest"])
    return (pieces.repartition("open_key").sortWithinPartitions("open_key", "part", F.col("ends")[0])
            .mapInArrow(run, "open_key binary, digest string"))


def prefix_trie(sequences: DataFrame) -> DataFrame:
    """One row per node of the trie of ``sequences`` (``conv_id``, ``steps``).

    ``conv_id`` is the smallest member, ``depth`` the number of turns, ``parent_conv_id`` the
    parent's ``conv_id`` (null for the root). ``n_convs`` counts members, ``n_children``
    children, ``n_leaves`` childless nodes in the subtree. ``saved_tokens`` adds up, over the
    subtree, the words of each node's last turn times its members but one. ``ends_sha256``
    is the digest of the ids of the conversations that end at the node, in ascending order.
    Conversations without turns end at the root. An empty table has no nodes.
    """
    spark = sequences.sparkSession
    checkpoint_root(spark)  # sets the folder that checkpoint() writes to
    rows = stored(sequences.select(
        "conv_id", F.unhex(F.array_join(F.transform("steps", lambda s: F.hex(s["key"])), "")).alias("path"),
        F.transform("steps", lambda s: s["words"]).alias("words")), "sequences")
    # Equal conversations are dealt out by their ids too, so many copies fill several partitions.
    rows = rows.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").checkpoint()
    rows = rows.withColumn("part", F.spark_partition_id())

    # One row per partition, each with the openings shared with its neighbours.
    ends = rows.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high")).orderBy("part").toArrow()
    low, high = ends["low"].to_pylist(), ends["high"].to_pylist()
    edges = [-1, *(int(shared_turns([a, b])[0]) for a, b in zip(high, low[1:])), -1]
    borders = spark.createDataFrame(list(zip(ends["part"].to_pylist(), edges, edges[1:])),
                                    "part int, before int, after int")
    nodes = stored(rows.join(F.broadcast(borders), "part").mapInArrow(_build_forests, NODE), "trie")

    counts = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    across = nodes.where("open_key is not null")
    digests = _list_digests(across.where("size(ends) > 0").select("open_key", "part", "ends"))
    merged = stored(across.groupBy("open_key").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_key").alias("parent_key"),
        *(F.sum(c).alias(c) for c in counts)).join(digests, "open_key", "left"), "border-nodes")
    columns = ["conv_id", "depth", "parent_conv_id", *counts, "ends_sha256", "parent_key"]
    both = nodes.where("open_key is null").select(columns).union(merged.select(
        "conv_id", "depth", F.lit(None).cast("long"), *counts, F.coalesce("digest", F.lit(EMPTY)), "parent_key"))
    above = merged.select(F.col("open_key").alias("parent_key"), F.col("conv_id").alias("above"))
    return both.join(above, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "above").alias("parent_conv_id"), *counts, "ends_sha256")


def conversation_prefixes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The prefix trie of the conversations table."""
    return prefix_trie(turn_sequences(spark.read.parquet(table_path(base_dir, "conversations"))))
