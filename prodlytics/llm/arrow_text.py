"""Columns of text as byte arrays: words, word fingerprints and per-row annotation.

Python tasks see text as the byte buffer of an Arrow column, so splitting and
hashing run over whole blocks of rows with numpy and make no Python object per
word. Memory is bounded by the block size plus the words of the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

BLOCK_BYTES = 1 << 21
BATCH_ROWS = 1024  # rows whose results a task holds at a time
CHUNK_BYTES = 1 << 15  # the work arrays of a chunk fit in a core's cache

_rng = np.random.default_rng(20240101)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# ASCII capitals hash like small letters.
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_EXACT_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}

ALNUM_WORD = np.zeros(256, bool)  # digits, ASCII letters and everything beyond ASCII
for _a, _b in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    ALNUM_WORD[_a:_b + 1] = True
SPACE_WORD = np.ones(256, bool)  # everything but ASCII white space
SPACE_WORD[[0x20, *range(0x09, 0x0E)]] = False
LINE = np.ones(256, bool)  # everything but line feeds
LINE[0x0A] = False


def _power_table(base: int, n: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < n:
        size = 1 << max(n, CHUNK_BYTES + 1024).bit_length()
        with np.errstate(over="ignore"):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            table = np.multiply.accumulate(table)
        if n <= 4 * CHUNK_BYTES:
            _powers[base] = table
    return table


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def span_fingerprints(data: np.ndarray, begin: np.ndarray, end: np.ndarray,
                      exact: bool = False) -> np.ndarray:
    """64-bit fingerprint of ``data[begin:end]`` for every span; spans are in order.

    A fingerprint is a polynomial of the bytes, read off running sums, so the
    cost is per byte and not per span. ``exact`` tells capitals from small letters.
    """
    out = np.empty(len(begin), np.uint64)
    values = _EXACT_BYTE if exact else _BYTE
    i = 0
    while i < len(begin):
        lo = int(begin[i])
        j = max(i + 1, int(np.searchsorted(end, lo + CHUNK_BYTES, "right")))
        n = int(end[j - 1]) - lo
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values[data[lo:lo + n]] * _power_table(_BASE, n)[:n], out=sums[1:])
        b, e = begin[i:j] - lo, end[i:j] - lo
        out[i:j] = mixed((sums[e] - sums[b]) * _power_table(_BASE_INVERSE, n + 1)[b]
                         + (e - b).astype(np.uint64))
        i = j
    return out


def spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray
          ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of ``inside`` bytes that do not cross a text's end.

    Returns where the runs begin and end and, per text, the number of runs before it.
    """
    begins, ends = [], []
    n, table = len(data), inside.tobytes()
    for lo in range(0, n, CHUNK_BYTES):
        hi = min(n, lo + CHUNK_BYTES)
        is_in = np.zeros(hi - lo + 2, bool)  # one byte before and after
        is_in[1:-1] = np.frombuffer(data[lo:hi].tobytes().translate(table), bool)
        is_in[0] = lo > 0 and inside[data[lo - 1]]
        cut = np.zeros(hi - lo + 1, bool)
        at = offsets[np.searchsorted(offsets, lo):np.searchsorted(offsets, hi, "right")]
        cut[at - lo] = True
        here = slice(None) if hi == n else slice(0, -1)
        begins.append(lo + np.flatnonzero((is_in[1:] & (~is_in[:-1] | cut))[here]))
        ends.append(lo + np.flatnonzero((is_in[:-1] & (~is_in[1:] | cut))[here]))
    begin = np.concatenate(begins) if begins else np.zeros(0, np.int64)
    end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
    return begin, end, np.searchsorted(begin, offsets)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes and offsets of a string or binary column; nulls are empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type)
                                  or pa.types.is_large_string(column.type) else b"")
    wide = column.type in (pa.large_string(), pa.large_binary())
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size \
        else np.zeros(0, np.uint8)
    return raw[offsets[0]:offsets[-1]], offsets - offsets[0]


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES
                ) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Consecutive rows of about ``size`` bytes: their slice, bytes and offsets."""
    data, offsets = text_buffer(column)
    i, n = 0, len(offsets) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        j = min(j, n)
        yield slice(i, j), data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i]
        i = j


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added while ``df`` has such a column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def annotate(df: DataFrame, text: str, result: T.StructType,
             start: Callable[[], Callable[[pa.Array], pa.StructArray]],
             name: str, keep: list[str] | None = None) -> DataFrame:
    """``df`` with a struct column ``name`` computed from its ``text`` column.

    ``start`` runs once in each task and returns the function for Arrow batches.
    Only the columns in ``keep`` (default: all) leave the task again.
    """
    keep = df.columns if keep is None else keep
    df = df.select(*dict.fromkeys([*keep, text]))
    schema = T.StructType([*(df.schema[c] for c in keep), T.StructField(name, result)])
    arrow = to_arrow_type(result)

    def run(batches):
        of = start()
        for whole in batches:
            for i in range(0, whole.num_rows, BATCH_ROWS):
                batch = whole.slice(i, BATCH_ROWS)
                made = of(batch.column(text))
                made = made if made.type == arrow else made.cast(arrow)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in keep), made], [*keep, name])

    return df.mapInArrow(run, schema)


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.ListArray:
    """One list per row, of ``counts`` values each."""
    ends = np.zeros(len(counts) + 1, np.int32)
    np.cumsum(counts, out=ends[1:])
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values)
                                    if isinstance(values, np.ndarray) else values)


