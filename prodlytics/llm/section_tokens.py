"""Count tokens per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other counts than the whole text has, because a token
can reach across a boundary. Here a document is encoded once. Its tokens' character spans
are joined to the sections' spans, and a token that crosses a boundary counts for the
section in which it begins. The sections' counts so add up to the document's.

A section is a line with its line feed.
"""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from prodlytics.llm import arrow_text as at
from prodlytics.llm.library_tokens import PieceEncoder
from prodlytics.sources.tables import table_path

TOKENIZER_FILE = "byte_bpe_50k.json"

SECTION = T.StructType([T.StructField(c, T.LongType()) for c in ("first_char", "n_chars", "n_tokens")])
COUNTED = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("n_crossing", T.LongType()),
    T.StructField("sections", T.ArrayType(SECTION, False))])


def count_block(encoder: PieceEncoder, data: np.ndarray, offsets: np.ndarray) -> pa.StructArray:
    """Token counts of a block of texts and of their sections."""
    ids, tokens = encoder.encode(data, offsets)
    end = np.cumsum(encoder.token_bytes[ids])
    start = end - encoder.token_bytes[ids]
    opens = np.zeros(len(data) + 1, bool)
    opens[1:] = data == 0x0A
    opens[offsets] = True
    begin = np.flatnonzero(opens[:-1])
    section = np.searchsorted(begin, start, "right") - 1
    stop = np.append(begin[1:], len(data))[:len(begin)]
    text = np.repeat(np.arange(len(tokens)), tokens)
    crossing = np.bincount(text[end > stop[section]], minlength=len(tokens))
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    before = np.searchsorted(begin, offsets)
    rows = np.diff(before)
    sections = pa.StructArray.from_arrays([
        pa.array(chars[begin] - np.repeat(chars[offsets[:-1]], rows)), pa.array(chars[stop] - chars[begin]),
        pa.array(np.bincount(section, minlength=len(begin)))], SECTION.names)
    return pa.StructArray.from_arrays(
        [pa.array(tokens), pa.array(crossing), at.list_array(sections, rows)], COUNTED.names)


def count_section_tokens(docs: DataFrame, tokenizer_json: str, text: str = "text",
                         keep: list[str] | None = None, name: str = "counted") -> DataFrame:
    """``docs`` with a struct column ``name``: ``n_tokens``, ``n_crossing``, ``sections``.

    Null and empty texts have no tokens and no sections. Rows are counted one by one and
    other columns pass through.
    """
    shared = docs.sparkSession.sparkContext.broadcast(PieceEncoder(tokenizer_json))

    def start():
        encoder = shared.value
        return lambda texts: pa.concat_arrays(
            [count_block(encoder, data, offsets) for _, data, offsets in at.text_blocks(texts)])
    return at.annotate(docs, text, COUNTED, start, at.free_name(docs, name), keep)


def section_token_counts(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document and of each of its lines."""
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return count_section_tokens(docs, tokenizer.read_text(), keep=["doc_id"]).select("doc_id", "counted.*")
