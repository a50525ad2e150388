"""Dropping lines that repeat across documents.

Two Bloom filters, one of line hashes seen once and one of those seen twice,
are built over all lines. Only lines whose hash is in the second filter can
repeat; they alone are shuffled, by a 128-bit digest of the whole line, to
confirm the repeat and to find the first document that holds the line.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cabflow.llm.common import SPACE, slices, with_results

SEGMENT_BITS = 6


def deduplicate_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_chars: int = 10, filter_bits: int = 28) -> DataFrame:
    """Every document without the lines that an earlier document holds.

    Lines are compared without surrounding white space and with A-Z in lower
    case. A line of at least ``min_chars`` characters that occurs in two or more
    documents stays only in the document with the smallest id, where all its
    occurrences stay. Shorter lines always stay.

    Returns the input columns, the text without the dropped lines, ``n_lines``
    (before dropping) and ``n_dropped``. Null text counts as one empty line and
    becomes empty text. Rows with equal ids count as one document; rows with a
    null id keep all lines and don't count as holders. Input columns named like
    a result are replaced.

    Each filter has ``2**filter_bits`` bits (32 MB by default, 10 bits at least), whatever the
    input's size. When lines far outnumber the bits, more unique lines are
    checked by the shuffle, which then carries some 30 bytes for each line; the
    result is exact at any size.
    """
    spark = docs.sparkSession
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    seen_twice = spark.sparkContext.broadcast(_seen_twice(source, min_chars, filter_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(seen_twice.value, np.uint8)
        for batch in slices(batches):
            owner, line, digests = _line_digests(batch["text"], min_chars)
            first, second = _positions(digests, filter_bits)
            found = np.flatnonzero((bits[first >> 3] >> (first & 7) & 1) & (bits[second >> 3] >> (second & 7) & 1))
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(owner[found])), pa.array(digests[found, 0].view(np.int64)),
                 pa.array(digests[found, 1].view(np.int64)), pa.array(line[found])], ["id", "high", "low", "line"])

    id_type = source.schema["id"].dataType.simpleString()
    found = source.mapInArrow(suspects, f"id {id_type}, high long, low long, line int").checkpoint()
    holders = (found.groupBy("high", "low").agg(F.min("id").alias("first"), F.max("id").alias("last"))
               .where("first < last").drop("last").checkpoint())  # a join with a table can split frequent lines over tasks
    drops = (found.join(holders, ["high", "low"]).where("id > first")
             .groupBy(F.col("id").alias("drop_id")).agg(F.collect_set("line").alias("drops")))
    rows = docs.select(F.struct("*").dropFields(text_col).alias("row"), F.col(id_col).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    joined = rows.join(drops, F.col("id") == F.col("drop_id"), "left")
    shortened = _without_lines(F.when(F.col("drops").isNotNull(), F.col("text")), "drops")
    return with_results("row", joined, {
        text_col: F.coalesce(shortened, "text"),
        "n_lines": F.size(F.split("text", "\n")).cast("long"),
        "n_dropped": F.coalesce(F.size("drops"), F.lit(0)).cast("long"),
    })


def _seen_twice(source: DataFrame, min_chars: int, filter_bits: int) -> bytes:
    """The filter of line hashes that occur at least twice, as packed bits.

    Tasks send the positions they have set, by segment of the filters; one task
    for each segment merges them into both filters and returns the second.
    """
    shift = filter_bits - SEGMENT_BITS

    def set_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, _, digests = _line_digests(batch["text"], min_chars)
            once, counts = np.unique(np.concatenate(_positions(digests, filter_bits)), return_counts=True)
            twice = once[counts > 1]
            ends = np.arange(1 << SEGMENT_BITS, dtype=np.int64) + 1 << shift
            parts = [[x.astype("<u4").tobytes() for x in np.split(v, np.searchsorted(v, ends[:-1]))] for v in (once, twice)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(ends)), pa.int32()), *(pa.array(p, pa.binary()) for p in parts)],
                                             ["segment", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                once, twice = filters.setdefault(row["segment"], (np.zeros(1 << shift, bool), np.zeros(1 << shift, bool)))
                seen, again = (np.frombuffer(row[k], "<u4") - (row["segment"] << shift) for k in ("once", "twice"))
                twice[seen[once[seen]]] = True
                twice[again] = True
                once[seen] = True
        for segment, (_, twice) in filters.items():
            packed = zlib.compress(np.packbits(twice, bitorder="little").tobytes(), 1)
            yield pa.RecordBatch.from_arrays([pa.array([segment], pa.int32()), pa.array([packed], pa.binary())], ["segment", "bits"])

    positions = source.select("text").mapInArrow(set_positions, "segment int, once binary, twice binary")
    merged = positions.repartition(1 << SEGMENT_BITS, "segment").mapInArrow(merge, "segment int, bits binary")
    bits = np.zeros(1 << filter_bits - 3, np.uint8)
    for row in merged.toLocalIterator():
        part = np.frombuffer(zlib.decompress(row["bits"]), np.uint8)
        bits[row["segment"] * len(part):][:len(part)] = part
    return bits.tobytes()


def _line_digests(text: pa.Array, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every line that is long enough: the text's place, the line's number
    from 0, and its digest as two 64-bit halves."""
    lines = pc.split_pattern(pc.fill_null(text, ""), "\n")
    owner = pc.list_parent_indices(lines).to_numpy(zero_copy_only=False)
    keys = pc.ascii_lower(pc.utf8_trim(lines.flatten(), characters=SPACE))
    starts = np.searchsorted(owner, np.arange(len(text)))
    found = np.flatnonzero(pc.greater_equal(pc.utf8_length(keys), min_chars).to_numpy(zero_copy_only=False))
    digests = b"".join(map(xxhash.xxh3_128_digest, keys.take(pa.array(found)).cast(pa.binary()).to_pylist()))
    return owner[found], (found - starts[owner[found]]).astype(np.int32), np.frombuffer(digests, np.uint64).reshape(-1, 2)


def _positions(digests: np.ndarray, filter_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Two places in a filter of ``2**filter_bits`` bits for each digest."""
    return tuple((digests[:, k] >> np.uint64(64 - filter_bits)).astype(np.int64) for k in (0, 1))


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, drops: pd.Series) -> pd.Series:
    def shorten(value, dropped):
        if value is None:
            return None
        dropped = set(dropped)
        return "\n".join(line for k, line in enumerate(value.split("\n")) if k not in dropped)
    return pd.Series([shorten(*x) for x in zip(text, drops)], dtype=object)
