"""The words of many texts at once, as places in one array of bytes, so that
steps over words are array operations instead of loops."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabflow.llm.common import SPACE

BLOCK = 1 << 20
SCATTER = np.uint64(0x9E3779B97F4A7C15)
IS_SPACE = np.isin(np.arange(256), list(SPACE.encode()))
LETTERS = np.random.default_rng(23).integers(0, 1 << 64, 256, np.uint64)


class Words(NamedTuple):
    """``data`` holds the texts' bytes with a line feed after each; a word lies
    from ``starts`` to ``ends`` (excluded), and text k has the words from
    ``bounds[k]`` to ``bounds[k + 1]``."""
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def codes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        found = np.empty(len(self.starts), np.uint64)
        edges = np.unique(np.searchsorted(self.starts, np.arange(0, len(self.data), BLOCK)))
        for first, last in pairwise([*edges[edges < len(found)], len(found)]):
            low, high = self.starts[first], self.ends[last - 1]
            starts, ends = self.starts[first:last] - low, self.ends[first:last] - low
            found[first:last] = _sums_between(LETTERS[self.data[low:high]], starts, ends)
        return scattered(found)

    def joined(self, keep: np.ndarray) -> pa.Array:
        """Each text's kept words, joined by one space."""
        last = np.flatnonzero(keep)
        owner = np.searchsorted(self.bounds, last, "right") - 1
        last = last[np.append(np.diff(owner) > 0, True)] if len(last) else last
        until = self.ends + 1
        until[last] -= 1  # no space after a text's last word
        lengths = np.where(keep, until - self.starts, 0)
        edges = np.zeros(len(self.data) + 1, np.int8)
        edges[self.starts[keep]] += 1
        edges[until[keep]] -= 1
        data = self.data.copy()
        data[self.ends] = ord(" ")
        kept = data[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
        offsets = np.concatenate([[0], np.cumsum(lengths)])[self.bounds].astype(np.int32)
        return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(kept))


def split_words(texts: pa.Array) -> Words:
    """The white-space separated words of each text; null has none."""
    lines = pc.binary_join_element_wise(pc.fill_null(texts.cast(pa.string()), ""), "", "\n")
    offsets = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset:lines.offset + len(lines) + 1].astype(np.int64)
    data = np.frombuffer(lines.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
    space = IS_SPACE[data]
    before = np.append(True, space[:-1])
    starts, ends = np.flatnonzero(before & ~space), np.flatnonzero(~before & space)
    return Words(data, starts, ends, np.searchsorted(starts, offsets - offsets[0]))


def runs_of(codes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of every ``width`` codes in a row."""
    starts = np.arange(max(0, len(codes) - width + 1))
    return scattered(_sums_between(codes, starts, starts + width))


def scattered(codes: np.ndarray) -> np.ndarray:
    """The codes with every bit spread over all others."""
    codes = (codes ^ (codes >> np.uint64(32))) * SCATTER
    codes = (codes ^ (codes >> np.uint64(29))) * SCATTER
    return codes ^ (codes >> np.uint64(32))


def in_parts(step: Callable[..., pa.Array], rows: int, *columns: pa.Array) -> pa.Array:
    """``step`` applied to ``rows`` rows at a time, so that what it makes of long texts stays small."""
    parts = [step(*[c.slice(k, rows) for c in columns]) for k in range(0, max(1, len(columns[0])), rows)]
    return pa.concat_arrays(parts)


def _sums_between(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hashes of the stretches of ``values``, by differences of running sums."""
    powers, inverse = _powers(1 << max(BLOCK, len(values)).bit_length())
    sums = np.append(np.uint64(0), np.cumsum(values * powers[:len(values)], dtype=np.uint64))
    return (sums[ends] - sums[starts]) * inverse[starts]


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = int(SCATTER)
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size, number, np.uint64)), dtype=np.uint64) for number in (base, pow(base, -1, 1 << 64)))
