"""Stretches of text that repeat themselves, found with a dictionary of basic factors.

The dictionary names every stretch of 1, 2, 4, 8 ... words; equal stretches have
equal names. Where a name occurs again within twice the length that is looked for,
the distance may be a period. Occurrences at equal distances form an arithmetic
progression, which proposes only that distance, not its multiples. Each proposal is
extended both ways by comparing names, from the longest stretches to the shortest.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import with_results
from cabflow.llm.words import SCATTER, in_parts, scattered, split_words

FOUND_TYPE = "struct<text:string,runs:array<struct<start:long,length:long,period:long>>,n_words:long>"
ROWS = 500


def collapse_repeats(docs: DataFrame, text_col: str = "text", least_words: int = 12) -> DataFrame:
    """The documents with every periodic run cut down to its first period.

    A run is a longest stretch of at least ``least_words`` words, and of at least two
    periods, in which words one period apart are equal; its period is the smallest
    such distance. Runs may overlap. A word goes if any run holds it after that run's
    first period; the others stay, joined by one space.

    Returns the input columns with the shorter text, ``runs`` (``start`` as word
    number from 0, ``length`` and ``period`` in words; by start, then period) and
    ``n_words`` (before). Null and empty texts have no words and become empty.
    Each row stands for itself, so repeated rows, null ids and an empty table need no
    special care; input columns named like a result are replaced.

    No row is shuffled. A text's names take some 8 bytes for each word and power of
    two up to its longest repeat. Words are compared by 64-bit hashes.
    """
    @F.arrow_udf(FOUND_TYPE)
    def collapse(texts: pa.Array) -> pa.Array:
        return in_parts(lambda part: _collapsed(part, least_words), ROWS, texts)

    rows = docs.select(F.struct("*").alias("row"), collapse(text_col).alias("found"))
    return with_results("row", rows, {text_col: F.col("found.text"), "runs": F.col("found.runs"), "n_words": F.col("found.n_words")})


def _collapsed(texts: pa.Array, least_words: int) -> pa.Array:
    words = split_words(texts)
    start, length, period = periodic_runs(words.codes(), words.bounds, least_words)
    edges = np.zeros(len(words.starts) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    owner = np.searchsorted(words.bounds, start, "right") - 1
    runs = pa.StructArray.from_arrays([pa.array(start - words.bounds[owner]), pa.array(length), pa.array(period)], ["start", "length", "period"])
    offsets = np.searchsorted(owner, np.arange(len(words.bounds))).astype(np.int32)
    return pa.StructArray.from_arrays(
        [words.joined(np.cumsum(edges[:-1]) == 0), pa.ListArray.from_arrays(pa.array(offsets), runs), pa.array(np.diff(words.bounds))],
        ["text", "runs", "n_words"])


def periodic_runs(codes: np.ndarray, bounds: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and period; ``bounds`` are
    the edges of texts, which no run crosses."""
    names, repeated = basic_factors(codes, bounds)
    found, smallest = [np.zeros((2, 0), np.int64)], 1
    while 2 * smallest <= np.diff(bounds).max(initial=0):
        found.append(_proposals(names, repeated, smallest, least_words))
        smallest *= 2
    place, period = np.concatenate(found, axis=1)
    start = place - _common(names, place, place + period, backwards=True)
    length = place + _common(names, place, place + period) + period - start
    long_enough = length >= np.maximum(least_words, 2 * period)
    rows = np.stack([start, length, period])[:, long_enough]
    rows = rows[:, np.lexsort(rows[::-1])]
    first = np.append(True, (np.diff(rows[:2]) != 0).any(axis=0))[:rows.shape[1]]  # of equal stretches, the smallest period
    rows = rows[:, first]
    return tuple(rows[:, np.lexsort((rows[2], rows[0]))])


def basic_factors(codes: np.ndarray, bounds: np.ndarray) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each power of two, the name of the stretch that starts at each word, and
    the places of those that repeat; as far as any do. Stretches that leave their
    text have names of their own."""
    size = np.diff(bounds)
    left = np.repeat(bounds[1:], size) - np.arange(len(codes))
    alone = scattered(np.arange(len(codes), dtype=np.uint64) + np.uint64(1 << 40))
    name, length = scattered(codes + np.repeat(np.arange(len(size), dtype=np.uint64), size) * SCATTER), 1
    open_, names, repeated = np.arange(len(codes)), [], []
    while len(open_):
        own = name[open_]
        ranked = np.sort(own)
        twice = ranked[1:][ranked[1:] == ranked[:-1]]
        if not len(twice):
            break
        open_ = open_[twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own]
        names.append(name)
        repeated.append(open_)
        open_ = open_[left[open_] >= 2 * length]
        longer = alone.copy()
        longer[open_] = scattered(name[open_] * SCATTER + name[open_ + length])
        name, length = longer, 2 * length
    return names, repeated


def _proposals(names: list[np.ndarray], repeated: list[np.ndarray], smallest: int, least_words: int) -> np.ndarray:
    """Places and periods, from ``smallest`` to twice that (excluded), that the
    names of one length propose.

    A run of these periods is so long that, of every ``step`` words in a row, one
    starts a stretch that lies in the run and occurs there again a period later."""
    periods = np.arange(smallest, 2 * smallest)
    room = int((np.maximum(least_words, 2 * periods) - periods).min())
    level = max(0, (2 * (room + 1) // 3).bit_length() - 1)
    length = 1 << level
    step = room - length + 1
    if level >= len(names):
        return np.zeros((2, 0), np.int64)
    order = repeated[level][np.argsort(names[level][repeated[level]], kind="stable")]
    ranked = names[level][order]
    group = np.cumsum(np.append(False, ranked[1:] != ranked[:-1]))
    gap = np.append(0, np.diff(order))
    turns = np.cumsum(np.append(True, (gap[1:] != gap[:-1]) | (gap[1:] > length)))

    keys = group * (len(names[level]) + 2 * smallest) + order
    own = np.flatnonzero(order % step == 0)
    low, high = (np.searchsorted(keys, keys[own] + reach) for reach in (smallest, 2 * smallest))
    own, count = np.repeat(own, high - low), high - low
    other = np.arange(len(own)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    after = np.minimum(own + 1, len(gap) - 1)
    multiple = (other > after) & (turns[other] == turns[after]) & (gap[after] <= length)
    own, other = own[~multiple], other[~multiple]
    return np.stack([order[own], order[other] - order[own]])


def _common(names: list[np.ndarray], a: np.ndarray, b: np.ndarray, backwards: bool = False) -> np.ndarray:
    """How many words from ``a`` and from ``b`` on (or before them) are equal."""
    total = np.zeros(len(a), np.int64)
    for level in range(len(names) - 1, -1, -1):
        length, name = 1 << level, names[level]
        x, y = (a - total - length, b - total - length) if backwards else (a + total, b + total)
        inside = (x >= 0) & (y < len(name))
        equal = inside & (name[np.where(inside, x, 0)] == name[np.where(inside, y, 0)])
        total[equal] += length
    return total
