"""Packing tokenized documents into sequences of a fixed length."""

from __future__ import annotations

import base64
import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import slices

# Splits text before byte-pair merging; belongs to the byte-level vocabulary's rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

GROUP_PIECES = 20_000


def pack_documents(docs: DataFrame, rank_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 2048, end_token: int = 0, keep_ids: bool = False) -> DataFrame:
    """Token sequences of at most ``capacity``, each filled with whole documents.

    A document is its text's token ids followed by ``end_token``. Documents that
    are longer than a sequence are cut into full pieces from the end; the rest,
    if any, is the first piece. Returns for each piece the document's id under
    its own name, ``piece`` (from 0), ``start`` (the document's ids before it),
    ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    numbers), ``sequence_id``, ``offset`` in the sequence and, if ``keep_ids``,
    the ``ids``. Null text counts as empty: a piece with only ``end_token``.
    Repeated rows and null ids are packed like any others.

    ``rank_file`` is a byte-pair vocabulary in the rank format; the driver reads
    it. Pieces are dealt by hash into groups of about 20,000, and each group is
    packed by itself, so a task's memory doesn't grow with the corpus; a group
    leaves at most a few sequences part empty.
    """
    pieces = (cut_documents(docs, rank_file, id_col, text_col, capacity, end_token, keep_ids)
              .withColumn("key", F.monotonically_increasing_id()).checkpoint())
    groups = pieces.count() // GROUP_PIECES + 1
    placed = (pieces.select("key", "length", F.pmod(F.xxhash64("key"), F.lit(groups)).alias("group"))
              .groupBy("group").applyInPandas(lambda rows: _place(rows, capacity), "key long, sequence_id long, offset int"))
    ids = [F.arrow_udf(_unpacked, "array<int>")("ids").alias("ids")] if keep_ids else []
    return (pieces.join(placed, "key")
            .select(F.col("id").alias(id_col), "piece", F.col("start").cast("long"), F.col("length").cast("long"),
                    "ids_crc32", "sequence_id", F.col("offset").cast("long"), *ids))


def cut_documents(docs: DataFrame, rank_file: str, id_col: str, text_col: str, capacity: int,
                  end_token: int, keep_ids: bool) -> DataFrame:
    """The pieces of every document, with a checksum of their token ids and, if
    ``keep_ids``, the ids as bytes: two for each if the vocabulary allows, else four,
    and one in front that says which."""
    with open(rank_file, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        vocabulary = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.value.splitlines())}
        kind = np.dtype("<u2" if max(vocabulary.values(), default=0) < 1 << 16 and end_token < 1 << 16 else "<u4")
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary, special_tokens={})
        for batch in slices(batches):
            out: list[tuple] = []
            for row, text in enumerate(batch["text"]):
                ids = np.array(encoding.encode_ordinary(text.as_py() or "") + [end_token], "<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity) if len(ids) > capacity else [len(ids)]
                start = 0
                for piece, end in enumerate(ends):
                    part = ids[start:end]
                    out.append((row, piece, start, end - start, zlib.crc32(part.tobytes()), bytes([kind.itemsize]) + part.astype(kind).tobytes() if keep_ids else None))
                    start = end
            rows, *columns, kept = zip(*out) if out else [()] * 6
            types = [pa.int32(), pa.int32(), pa.int32(), pa.int64()]
            arrays = [batch["id"].take(pa.array(rows, pa.int64())), *map(pa.array, columns, types)]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                arrays, names = [*arrays, pa.array(kept, pa.binary())], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names)

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {source.schema['id'].dataType.simpleString()}, piece int, start int, length int, ids_crc32 long"
    return source.mapInArrow(cut, schema + ", ids binary" * keep_ids)


def _unpacked(ids: pa.Array) -> pa.Array:
    parts = [np.frombuffer(x, f"<u{x[0]}", offset=1).astype(np.int32) for x in ids.to_pylist()]
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int32), *parts])))


def _place(rows: pd.DataFrame, capacity: int) -> pd.DataFrame:
    rows = rows.sort_values("key", ignore_index=True)
    sequence, offset = best_two_fit(rows["length"].to_numpy(), capacity)
    return pd.DataFrame({"key": rows["key"], "sequence_id": (int(rows["group"].iloc[0]) << 32) + sequence, "offset": offset})


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it of every item.

    A bin takes the largest item that fits, again and again. If a gap is left,
    the bin's smallest item makes way for the two unpacked items that fill the
    widened gap best, if they fill more of it. Lengths are from 1 to ``capacity``.
    """
    order = np.argsort(lengths, kind="stable")
    by_length = {int(lengths[part[0]]): part.tolist() for part in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1) if len(part)}
    open_lengths = sorted(by_length)
    bins, offsets, number = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0

    def take(length: int) -> int:
        items = by_length[length]
        item = items.pop()
        if not items:
            open_lengths.pop(bisect_right(open_lengths, length) - 1)
        return item

    def give_back(length: int, item: int) -> None:
        if not by_length[length]:
            open_lengths.insert(bisect_right(open_lengths, length), length)
        by_length[length].append(item)

    def best_pair(room: int, least: int) -> tuple[int, int] | None:
        """Two unpacked lengths with the largest sum up to ``room``, above ``least``."""
        found, low, high = None, 0, bisect_right(open_lengths, room) - 1
        while low <= high:
            small, large = open_lengths[low], open_lengths[high]
            if small + large > room:
                high -= 1
                continue
            if small + large > least and (low < high or len(by_length[small]) > 1):
                found, least = (small, large), small + large
                if least == room:
                    break
            low += 1
        return found

    while open_lengths:
        packed, gap = [], capacity
        while gap and (fitting := bisect_right(open_lengths, gap)):
            length = open_lengths[fitting - 1]
            packed.append((length, take(length)))
            gap -= length
        if gap and open_lengths:
            smallest = packed[-1][0]
            if pair := best_pair(gap + smallest, smallest):
                give_back(*packed.pop())
                packed += [(length, take(length)) for length in pair]
        place = 0
        for length, item in packed:
            bins[item], offsets[item] = number, place
            place += length
        number += 1
    return bins, offsets
