"""Mixing sources of text to target weights."""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cabflow.llm.common import SPACE, with_results, word_count

SHARD_DOCS = 20_000
WEIGHTS = (3, 1, 2)
SPAN_TYPE = "array<struct<first:long,last:long>>"


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, scale: float = 1.5, most_repeats: int = 2,
                block_words: int = 256, seed: int = 17, draw_by: tuple[str, ...] = ()) -> DataFrame:
    """How much of each document a weighted mix of all sources takes.

    The mix has ``scale`` times as many words as the documents. Sources, in
    code-point order with null last, get a share by ``weights``, repeated in
    turn; none gets more than ``most_repeats`` times its own words, and what it
    can't take goes to the others by weight. The mix is dealt to sources, then to
    the shards of each source, in blocks of ``block_words`` words by
    Sainte-Laguë's method of highest quotients. In a shard, the blocks that don't
    make up a whole pass are drawn at random with ``seed``, by the values of the
    columns ``draw_by`` (the id if there are none).

    Returns for each row the id and the source under their own names, ``size``
    (words of the text, 0 if null), ``source_size``, ``target`` (words the source
    should give), ``taken`` (words this document gives, repeats counted),
    ``passes`` (whole copies taken) and ``spans`` (word ranges, last excluded,
    taken once more). Runs over the same rows agree. Repeated rows and null ids
    are mixed like any others.

    The driver holds one row for each source; shards have about 20,000 documents.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
                        *[F.xxhash64(F.lit(seed + k), *(draw_by or (id_col,))).alias(name) for k, name in enumerate(("draw", "order"))])
    totals = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"]))
    sizes = [r["size"] for r in totals]
    targets = share_with_limits(scale * sum(sizes), [weights[k % len(weights)] for k in range(len(sizes))],
                                [most_repeats * s for s in sizes])
    blocks = highest_quotients(np.array(targets), round(sum(targets) / block_words))
    shards = sum(r["n"] for r in totals) // SHARD_DOCS + 1
    source_type = sized.schema["source"].dataType.simpleString()
    goals = spark.createDataFrame(
        [(r["source"], k, r["size"], float(t), int(b)) for k, (r, t, b) in enumerate(zip(totals, targets, blocks))],
        f"goal_source {source_type}, number int, source_size long, target double, blocks long")

    numbered = (sized.join(F.broadcast(goals), F.col("source").eqNullSafe(F.col("goal_source"))).drop("goal_source")
                .withColumn("shard", F.pmod("draw", F.lit(shards))))

    def shard_quotas(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("shard", ignore_index=True)
        return rows.assign(quota=highest_quotients(rows["size"].to_numpy(float), int(rows["blocks"].iloc[0])))[["number", "shard", "quota"]]

    quotas = (numbered.groupBy("number", "blocks", "shard").agg(F.sum("size").alias("size"))
              .groupBy("number").applyInPandas(shard_quotas, "number int, shard long, quota long"))

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        return _draw_blocks(rows, block_words, most_repeats, seed)

    id_type = sized.schema["id"].dataType.simpleString()
    drawn = (numbered.drop("draw").join(quotas, ["number", "shard"])
             .groupBy("number", "shard").applyInPandas(draw, (
                 f"id {id_type}, source {source_type}, size long, source_size long, target double, taken long, passes int, spans {SPAN_TYPE}")))
    return drawn.withColumnsRenamed({"id": id_col, "source": source_col})


def mixed_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents as the mix takes them: a row for each whole pass, and one
    with the words of the spans taken once more. A document that the mix doesn't
    take has no row. Ids are those of ``docs`` and must not repeat there."""
    taken = mix.select(F.col(id_col).alias("mix_id"), "passes", "spans").where("taken > 0")
    rows = docs.select(F.struct("*").dropFields(text_col).alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    joined = rows.join(taken, F.col("id") == F.col("mix_id"))
    part = _words_in_spans(F.when(F.size("spans") > 0, F.col("text")), "spans")
    copies = joined.select("row", F.filter(F.concat(F.array_repeat("text", F.col("passes")), F.array(part)),
                                           lambda x: x.isNotNull()).alias("copies"))
    return with_results("row", copies.select("row", F.explode("copies").alias("text")), {text_col: F.col("text")}).select(*docs.columns)


def share_with_limits(total: float, weights: list[float], limits: list[float]) -> list[float]:
    """``total`` shared by weight; what exceeds a limit is shared by weight
    among the others, until none is above its limit."""
    shares, open_, left = [0.0] * len(weights), set(range(len(weights))), float(total)
    while open_:
        per_weight = left / sum(weights[k] for k in open_)
        over = {k for k in open_ if weights[k] * per_weight > limits[k]}
        for k in over or open_:
            shares[k] = float(limits[k]) if over else weights[k] * per_weight
        if not over:
            break
        left -= sum(limits[k] for k in over)
        open_ -= over
    return shares


def highest_quotients(votes: np.ndarray, seats: int) -> np.ndarray:
    """Sainte-Laguë's apportionment: each seat goes to the highest of the
    quotients votes / (2 * seats so far + 1); ties go to the first. Starts from
    each one's rounded-down share less one, which no party falls below, and deals
    out the rest one by one."""
    total = float(votes.sum())
    won = np.zeros(len(votes), np.int64)
    if total <= 0 or seats <= 0:
        return won
    won = np.maximum(0, np.floor(votes / total * max(0, seats - len(votes) / 2)).astype(np.int64) - 1)
    queue = [(-v / (2 * int(w) + 1), k) for k, (v, w) in enumerate(zip(votes, won)) if v > 0]
    heapq.heapify(queue)
    for _ in range(seats - int(won.sum())):
        k = queue[0][1]
        won[k] += 1
        heapq.heapreplace(queue, (-votes[k] / (2 * int(won[k]) + 1), k))
    return won


def _draw_blocks(rows: pd.DataFrame, block_words: int, most_repeats: int, seed: int) -> pd.DataFrame:
    """Take a shard's quota of blocks: whole passes over all, then drawn ones."""
    rows = rows.sort_values(["order", "size"], ignore_index=True)
    ends = rows["size"].cumsum().to_numpy()
    starts = ends - rows["size"].to_numpy()
    blocks = -(-int(ends[-1]) // block_words)
    quota = min(int(rows["quota"].iloc[0]), most_repeats * blocks)
    passes, rest = divmod(quota, blocks) if blocks else (0, 0)
    random = np.random.default_rng([seed, int(rows["number"].iloc[0]), int(rows["shard"].iloc[0])])
    drawn = np.zeros(blocks + 2, np.int8)
    drawn[1 + random.permutation(blocks)[:rest]] = 1
    edges = np.diff(drawn)
    first, last = (np.flatnonzero(edges == sign) * block_words for sign in (1, -1))
    spans = []
    for start, end, low, high in zip(starts, ends, np.searchsorted(last, starts, "right"), np.searchsorted(first, ends, "left")):
        spans.append([{"first": int(max(a, start) - start), "last": int(min(b, end) - start)}
                      for a, b in zip(first[low:high], last[low:high])] if end > start else [])
    taken = passes * rows["size"] + [sum(s["last"] - s["first"] for s in own) for own in spans]
    return rows[["id", "source", "size", "source_size", "target"]].assign(taken=taken, passes=passes, spans=spans)


@F.pandas_udf(StringType())
def _words_in_spans(text: pd.Series, spans: pd.Series) -> pd.Series:
    import re

    word = re.compile(f"[^{SPACE}]+")

    def cut(value, ranges):
        if value is None:
            return None
        places = [m.span() for m in word.finditer(value)]
        return "\n".join(value[places[r["first"]][0]:places[r["last"] - 1][1]] for r in ranges)
    return pd.Series([cut(*x) for x in zip(text, spans)], dtype=object)
