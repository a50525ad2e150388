"""Removing passages that an earlier document holds, by seeds that are extended.

Every stretch of the least length has an anchor: the shorter run of words in it with
the smallest hash. Equal stretches have equal anchors, so only stretches whose anchor
other documents share can repeat. They are extended around the anchor to the full
length, confirmed across documents, and put together to maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import are_set, bit_table, likely_in, slices, with_results
from cabflow.llm.words import SCATTER, Words, in_parts, runs_of, scattered, split_words

ROWS = 500
SPANS = "array<struct<first:int,last:int>>"
CODE = np.dtype([("high", np.int64), ("low", np.int32)])
SHORTER = "struct<text:string,n_words:long,n_removed:long>"
TAG_BITS = 31


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           least_words: int = 13, filter_bits: int = 27) -> DataFrame:
    """Every document without the passages that an earlier document holds.

    A passage is at least ``least_words`` words in a row, compared as they are. Where
    it also stands in a document with a smaller id, in the input and not in what is
    left of it, its words go; the others stay, joined by one space. Repeats within
    one document stay.

    Returns the input columns with the shorter text, ``n_words`` (before),
    ``n_removed`` and ``passages`` (the removed stretches by word number, ``last``
    excluded; null if there are none). Null and empty texts have no words and become
    empty. Rows with equal ids are one document, whose rows don't count as earlier than
    each other; rows with a null id lose nothing and aren't holders. Input columns
    named like a result are replaced.

    Shared anchors are marked in a filter of ``2**filter_bits`` bits (16 MB by
    default), whatever the input's size; it only saves work. Tasks decide repeats among
    their own documents and shuffle each different stretch once, those around one anchor
    in one row, so a passage that very many documents hold weighs no more than its rows
    for each batch. Stretches are compared by 95-bit hashes.
    """
    spark = docs.sparkSession
    window = 1 << max(0, (2 * least_words // 3).bit_length() - 1)
    # Rows of one id may hold different texts; a tag from the text tells them apart.
    tag = F.xxhash64(text_col).bitwiseAND((1 << TAG_BITS) - 1)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), tag.alias("tag")).where("id is not null")
    id_type = source.schema["id"].dataType.simpleString()

    def collect_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS):
            anchors, owner, _, _ = _anchors(split_words(batch["text"]), least_words, window)
            order = np.argsort(anchors, kind="stable")
            anchors, owner = anchors[order], owner[order]
            first = np.flatnonzero(_changes(anchors))
            last = np.append(first[1:], len(anchors))[:len(first)] - 1
            holders = 1 + (owner[first] != owner[last]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(anchors[first].view(np.int64)), pa.array(holders)], ["anchor", "holders"])

    shared = (source.select("text").mapInArrow(collect_anchors, "anchor long, holders int").groupBy("anchor")
              .agg(F.sum("holders").alias("holders")).where("holders > 1"))
    marks = spark.sparkContext.broadcast(bit_table(shared.select(F.col("anchor").bitwiseAND((1 << filter_bits) - 1)), filter_bits))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, ROWS):
            yield from _extended(batch, marks.value, filter_bits, least_words, window)

    found = source.withColumn("deal", F.xxhash64("id", "tag")).mapInArrow(extend, f"anchor long, id {id_type}, first long, last int, codes binary")
    repeated = (found.repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(lambda batches: _later_holders(batches, least_words), f"id {id_type}, first long, last int"))
    place = F.struct(F.col("first").bitwiseAND(0xFFFFFFFF).cast("int").alias("first"), "last")
    passages = (repeated.groupBy("id", F.shiftright("first", 32).alias("tag")).agg(F.collect_list(place).alias("passages"))
                .select("id", "tag", F.arrow_udf(_maximal, SPANS)("passages").alias("passages")).checkpoint())

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), tag.alias("tag"), F.col(text_col).alias("text"))
    affected = likely_in(F.col("id"), passages.select("id"))
    joined = (rows.where(affected).join(passages, ["id", "tag"], "left").select("row", "text", "passages")
              .union(rows.where(~affected).select("row", "text", F.lit(None).cast(SPANS))))
    return with_results("row", joined.select("row", "passages", F.arrow_udf(_without, SHORTER)("text", "passages").alias("found")), {
        text_col: F.col("found.text"), "n_words": F.col("found.n_words"), "n_removed": F.col("found.n_removed"), "passages": F.col("passages")})


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where any column differs from the row before; the first row does."""
    rows = len(columns[0])
    return np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0))[:rows] if rows else np.zeros(0, bool)


def _anchors(words: Words, least_words: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For every stretch that lies in one text: its anchor, the text, the word
    it starts at, and the codes of all words."""
    codes = words.codes()
    smallest = runs_of(codes, least_words - window + 1)
    width = 1
    while width < window:
        smallest = np.minimum(smallest[:-width], smallest[width:])
        width *= 2
    owner = words.owners()
    start = np.flatnonzero(owner[:len(smallest)] == owner[least_words - 1:]) if len(smallest) else np.zeros(0, np.int64)
    return smallest[start], owner[start], start, codes


def _held_before(high: np.ndarray, low: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which stretches also stand in a document of a smaller rank."""
    order = np.lexsort((rank, low, high))
    new = _changes(high[order], low[order])
    rank = rank[order]
    held = np.zeros(len(order), bool)
    held[order] = rank > rank[new][np.cumsum(new) - 1]
    return held


def _ends(new: np.ndarray) -> np.ndarray:
    """The last row of each group, for the mask of their first rows."""
    return np.append(new[1:], True)[:len(new)]


def _extended(batch: pa.RecordBatch, marks: np.ndarray, filter_bits: int, least_words: int, window: int) -> Iterator[pa.RecordBatch]:
    """The stretches around shared anchors. Those of the batch's first holder are to
    be confirmed: a row has the ``codes`` of neighbours with one anchor, and no ``last``.
    Those of later ones are put together to passages, which are dealt by ``deal``.
    ``first`` has the text's tag above the place."""
    words = split_words(batch["text"])
    anchors, owner, start, codes = _anchors(words, least_words, window)
    seeds = np.flatnonzero(are_set(marks, (anchors & np.uint64((1 << filter_bits) - 1)).astype(np.int64)))
    anchors, owner, start = anchors[seeds].view(np.int64), owner[seeds], start[seeds]
    stretches = np.empty(len(seeds), CODE)
    stretches["high"] = runs_of(codes, least_words)[start].view(np.int64)
    stretches["low"] = (runs_of(scattered(codes + SCATTER), least_words)[start] >> np.uint64(33)).astype(np.int32)
    rank = pc.rank(batch["id"], "ascending", tiebreaker="dense").to_numpy()[owner]
    later = _held_before(stretches["high"], stretches["low"], rank)
    tagged = (batch["tag"].to_numpy()[owner] << 32) + start - words.bounds[owner]

    def rows(chosen: np.ndarray, anchor: np.ndarray, last: pa.Array, codes: pa.Array) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(anchor), batch["id"].take(pa.array(owner[chosen])), pa.array(tagged[chosen]), last, codes],
                                          ["anchor", "id", "first", "last", "codes"])
    open_ = np.flatnonzero(~later)
    first = np.flatnonzero(_changes(anchors[open_], owner[open_], start[open_] - np.arange(len(open_))))
    bounds = (np.append(first, len(open_)) * CODE.itemsize).astype(np.int32)
    around = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(bounds), pa.py_buffer(stretches[open_].tobytes())])
    yield rows(open_[first], anchors[open_[first]], pa.nulls(len(first), pa.int32()), around)
    own = np.flatnonzero(later)
    new = _changes(owner[own], start[own] - np.arange(len(own)))
    first, last = own[new], own[_ends(new)]
    deal = scattered(batch["deal"].to_numpy()[owner[first]].astype(np.uint64) + start[first].astype(np.uint64)).view(np.int64)
    until = start[last] - words.bounds[owner[last]] + least_words
    yield rows(first, deal, pa.array(until.astype(np.int32)), pa.nulls(len(first), pa.binary()))


def _later_holders(batches: Iterator[pa.RecordBatch], least_words: int) -> Iterator[pa.RecordBatch]:
    """The passages that an earlier document holds, and the decided ones. Rows come in
    order of their anchors; those of the last one wait until the next begins."""
    waiting = []
    for batch in batches:
        decided = pc.is_valid(batch["last"])
        yield batch.filter(decided).select(["id", "first", "last"])
        rows = batch.filter(pc.invert(decided))
        if not rows.num_rows:
            continue
        anchors = rows["anchor"].to_numpy()
        begin = int(np.searchsorted(anchors, anchors[-1]))
        if begin or (waiting and waiting[-1]["anchor"][0].as_py() != anchors[0]):
            yield _confirmed([*waiting, rows.slice(0, begin)], least_words)
            waiting = []
        waiting.append(rows.slice(begin))
    if waiting:
        yield _confirmed(waiting, least_words)


def _codes(column: pa.BinaryArray) -> np.ndarray:
    """The stretches of all rows, one after the other."""
    bounds = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]].view(CODE) if len(column) else np.zeros(0, CODE)


def _confirmed(batches: list[pa.RecordBatch], least_words: int) -> pa.RecordBatch:
    """The passages of rows with all stretches around some anchors that an earlier document holds."""
    stretches = np.concatenate([_codes(batch["codes"]) for batch in batches])
    lengths = np.concatenate([pc.binary_length(batch["codes"]).to_numpy() for batch in batches])
    row = np.repeat(np.arange(len(lengths)), lengths // CODE.itemsize)
    ids = pa.concat_arrays([batch["id"] for batch in batches])
    rank = pc.rank(ids, "ascending", tiebreaker="dense").to_numpy()
    place = np.arange(len(row)) - np.flatnonzero(_changes(row))[row]
    held = np.flatnonzero(_held_before(stretches["high"], stretches["low"], rank[row]))
    new = _changes(row[held], held - np.arange(len(held)))
    first, last = held[new], held[_ends(new)]
    tagged = np.concatenate([batch["first"].to_numpy() for batch in batches])
    until = (tagged[row[last]] + place[last] & 0xFFFFFFFF) + least_words
    return pa.RecordBatch.from_arrays([ids.take(pa.array(row[first])), pa.array(tagged[row[first]] + place[first]), pa.array(until.astype(np.int32))],
                                      ["id", "first", "last"])


def _maximal(passages: pa.Array) -> pa.Array:
    """Overlapping and adjacent stretches of each row put together."""
    owner = pc.list_parent_indices(passages).to_numpy()
    first, last = (pc.struct_field(passages.flatten(), k).to_numpy().astype(np.int64) + (owner << 32) for k in (0, 1))
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    new = np.append(True, first[1:] > reach[:-1])[:len(first)]
    starts, ends = first[new], reach[np.append(new[1:], True)[:len(first)]]
    offsets = np.searchsorted(starts >> 32, np.arange(len(passages) + 1)).astype(np.int32)
    spans = pa.StructArray.from_arrays([pa.array((x & 0xFFFFFFFF).astype(np.int32)) for x in (starts, ends)], ["first", "last"])
    return pa.ListArray.from_arrays(pa.array(offsets), spans)


def _without(text: pa.Array, passages: pa.Array) -> pa.Array:
    def shorten(text: pa.Array, passages: pa.Array) -> pa.Array:
        words = split_words(text)
        start = words.bounds[pc.list_parent_indices(passages).to_numpy()]
        edges = np.zeros(len(words.starts) + 1, np.int64)
        for field, step in enumerate((1, -1)):
            np.add.at(edges, start + pc.struct_field(passages.flatten(), field).to_numpy(), step)
        keep = np.cumsum(edges[:-1]) == 0
        n = np.diff(words.bounds)
        removed = n - np.diff(np.append(0, np.cumsum(keep))[words.bounds])
        return pa.StructArray.from_arrays([words.joined(keep), pa.array(n), pa.array(removed)], ["text", "n_words", "n_removed"])
    return in_parts(shorten, ROWS, text, passages)
