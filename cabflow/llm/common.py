"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that separates words and surrounds lines: tab to carriage return, and space.
SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# How many characters around a match count as its context.
REACH = 40
BLOCK = 256


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1_000) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, so that what a step makes of long texts stays small."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def word_count(text: Column) -> Column:
    """Number of white-space separated words; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def with_results(row: str, df: DataFrame, results: dict[str, Column]) -> DataFrame:
    """Unpack the struct column ``row`` and add ``results``; a result replaces
    an input column of the same name (compared without case, as Spark does)."""
    taken = {name.lower() for name in results}
    kept = [F.col(row).getField(f.name).alias(f.name) for f in df.schema[row].dataType.fields
            if f.name.lower() not in taken]
    return df.select(*kept, *[column.alias(name) for name, column in results.items()])


def placed_matches(found: str, gaps: str) -> Column:
    """The matches of a pattern with their places.

    ``found`` names a column with the matches, ``gaps`` one with the text split at
    them; the gaps' lengths give the places."""
    steps = F.zip_with(F.slice(gaps, 1, F.size(found)), F.col(found), lambda gap, match: F.length(gap) + F.length(match))
    ends = running_total(steps)
    numbered = F.arrays_zip(F.col(found).alias("found"), ends.alias("end"))
    return F.when(F.size(found) > 0, F.transform(numbered, lambda s: F.struct(
        s["found"].alias("found"), (s["end"] - F.length(s["found"])).alias("start"), s["end"].alias("end"))))


def text_blocks(text: str) -> Column:
    """The text in blocks of equal length, so that reading near a place doesn't start from the front."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def context(blocks: str, span: Column) -> tuple[Column, Column]:
    """The text before and after a span, as far as context reaches, other matches
    included; ``blocks`` names a column with the text's blocks."""
    def part(start: Column, length: Column) -> Column:
        block = F.floor(start / BLOCK).cast("int")
        both = F.concat(*[F.coalesce(F.get(blocks, block + k), F.lit("")) for k in (0, 1)])
        return F.substr(both, start % BLOCK + 1, length)
    first = F.greatest(span["start"] - REACH, F.lit(0))
    return part(first, span["start"] - first), part(span["end"], F.lit(REACH))


def running_total(numbers: Column) -> Column:
    """Sums up to each element, taken in blocks so that long arrays aren't copied for every element."""
    def totals(part: Column, base: Column) -> Column:
        empty = F.array().cast("array<int>")
        return F.aggregate(part, F.struct(base.cast("int").alias("sum"), empty.alias("all")), lambda a, x: F.struct(
            (a["sum"] + x).cast("int").alias("sum"), F.concat(a["all"], F.array((a["sum"] + x).cast("int"))).alias("all")))
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int")), lambda k: F.slice(numbers, k * BLOCK + 1, F.lit(BLOCK)))
    start = F.struct(F.lit(0).alias("sum"), F.array().cast("array<array<int>>").alias("all"))
    return F.flatten(F.aggregate(blocks, start, lambda a, block: F.transform(F.array(totals(block, a["sum"])), lambda t: F.struct(
        t["sum"].alias("sum"), F.concat(a["all"], F.array(t["all"])).alias("all")))[0], lambda a: a["all"]))


def settled(df: DataFrame, partition_rows: int = 250_000) -> DataFrame:
    """The rows, computed once and kept in the session's shared checkpoint folder,
    in no more partitions than they fill: small tables between the steps of a long
    job otherwise cost a file for each pair of partitions in every shuffle."""
    saved = df.checkpoint()
    return saved.coalesce(saved.count() // partition_rows + 1)


def likely_wanted(df: DataFrame, key: str, wanted: DataFrame, most_bits: int = 26) -> DataFrame:
    """The rows of ``df`` whose ``key`` is in the one column of ``wanted``, and a
    few others, without a shuffle of ``df``."""
    return df.where(likely_in(F.col(key), wanted, most_bits))


def likely_in(key: Column, wanted: DataFrame, most_bits: int = 26) -> Column:
    """Whether the key may be in the one column of ``wanted``; false only if it isn't.

    A filter of 16 to 32 bits for each wanted key goes to all tasks, but never more
    than ``2**most_bits`` (8 MB by default). Beyond that, the more keys are wanted, the
    more others pass; a join afterwards makes the result exact.
    """
    filter_bits = min(most_bits, max(10, (16 * wanted.count()).bit_length()))

    def place(column: Column) -> Column:
        return F.xxhash64(column).bitwiseAND((1 << filter_bits) - 1)
    shared = wanted.sparkSession.sparkContext.broadcast(bit_table(wanted.select(place(F.col(wanted.columns[0]))), filter_bits))

    @F.pandas_udf("boolean")
    def passes(places: pd.Series) -> pd.Series:
        return pd.Series(are_set(shared.value, places.to_numpy(np.int64)))
    return passes(place(key))


def bit_table(places: DataFrame, filter_bits: int) -> np.ndarray:
    """``2**filter_bits`` bits, those at the one column's places set, in words of 64;
    tasks put the words together."""
    place = F.col(places.columns[0])
    words = (places.select(F.shiftright(place, 6).alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int")).alias("bit"))
             .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    table = np.zeros(1 << filter_bits - 6, np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table


def are_set(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the table's bits at these places are set."""
    return table[places >> 6] >> (places & 63) & 1 == 1
