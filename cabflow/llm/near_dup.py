"""Groups of nearly equal documents, found by a similarity join over chosen paths.

Documents with equal sets of word shingles are one class from the start. Every
other class has a sketch of minwise tokens. In each of several independent trees,
a class goes to the node of one of its tokens, so similar documents tend to
meet. A node's members are first compared with its leader, which joins large groups
of copies without comparing all pairs. Nodes that still hold different components
branch by further tokens while that makes them smaller. In the leaves, each component
is first joined to the nearest other one by sketch; what then still differs is
compared exhaustively. Every link is confirmed on the full sets of shingles.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import likely_wanted, settled, slices
from cabflow.llm.components import connected_components

TOKENS = 64
NODE_LIMIT = 1_000
DEEPEST = 4
BUCKET_ROWS = 2_000
LEADER_ROUNDS = 1
MULTIPLIERS = np.random.default_rng(5).integers(1, 1 << 63, TOKENS, np.uint64) * np.uint64(2) + np.uint64(1)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5,
                    percent: int = 80, recall: float = 0.9999) -> DataFrame:
    """One row for each document with its group of near duplicates.

    A document's set is its distinct runs of ``words`` words, with A-Z in lower
    case; fewer words are one run. Two documents are linked if their sets share
    at least ``percent`` % of their union. Returns the id under its own name,
    ``n_shingles`` (size of the set), ``component_id`` (the smallest id reachable
    by links, its own included) and ``kept`` (whether that is its own).

    The number of trees follows from ``recall``, the chance that a pair just at
    the limit meets in some node. Documents without words or text are linked with
    nothing. Rows with equal ids are one document; rows with a null id are left
    out of the join and have a null component.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    share = percent / 100
    trees = math.ceil(math.log(1 - recall) / math.log(1 - share * (1 - (1 - share) ** 2)))

    sketched = texts.mapInArrow(_sketches(words), f"id {id_type}, n long, high long, low long, sketch binary").checkpoint()
    classes = settled(sketched.where("n > 0 and id is not null").groupBy("high", "low")
                      .agg(F.min("id").alias("id"), F.min("n").alias("n"), F.min("sketch").alias("sketch")), 50_000)

    likely = max(1, math.floor(TOKENS * share - 4 * math.sqrt(TOKENS * share * (1 - share))))

    def sets_of(wanted: DataFrame) -> DataFrame:
        return likely_wanted(texts, "id", wanted).mapInArrow(_sets(words), f"id {id_type}, shingles array<long>")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose full sets are similar enough."""
        sets = sets_of(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
        both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
                .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"))
        shared = F.size(F.array_intersect("of_a", "of_b"))
        return (both.select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("total"))
                .where(F.col("shared") * (100 + percent) >= F.col("total") * percent).select("a", "b"))

    def close(pairs: DataFrame) -> DataFrame:
        """The pairs (a, b) whose sizes and sketches allow a link."""
        own = classes.select("id", "n", "sketch")
        return settled(pairs.join(own.toDF("a", "n_a", "sketch_a"), "a").join(own.toDF("b", "n_b", "sketch_b"), "b")
                       .where((F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) & (_shared_tokens("sketch_a", "sketch_b") >= likely))
                       .select("a", "b"))

    def token(place):
        return F.substring("sketch", place * 4 + 1, 4)

    roots = classes.select("id", F.col("id").alias("component"),
                           F.explode(F.array(*[F.xxhash64(F.lit(t), token(t)) for t in range(trees)])).alias("node"))
    open_ = _in_open_nodes(roots)
    groups = spark.createDataFrame([], f"node {id_type}, component {id_type}")
    for number in range(LEADER_ROUNDS):
        leaders = settled(open_.groupBy("node").agg(F.min(F.struct(F.xxhash64(F.lit(number), "node", "id").alias("order"), "id", "component")).alias("leader"))
                          .select("node", F.col("leader.id").alias("leader"), F.col("leader.component").alias("led")))
        met = (open_.join(leaders, "node").where("component != led")
               .select(F.least("id", "leader").alias("a"), F.greatest("id", "leader").alias("b")).distinct())
        links = settled(confirmed(close(met)))
        if links.isEmpty():
            break
        groups = connected_components(groups.toDF("a", "b").union(links))
        open_ = _in_open_nodes(open_.select("id", "node").join(groups.toDF("id", "component"), "id", "left")
                               .select("id", F.coalesce("component", "id").alias("component"), "node"))

    # Copies stay together however often they branch: a node whose parent was hardly larger is a leaf.
    divisible = F.col("members") > NODE_LIMIT
    leaves, large, depth = open_.where(~divisible), open_.where(divisible), 1
    while depth < DEEPEST and not large.isEmpty():
        place = F.pmod(F.xxhash64("node", "branch"), F.lit(TOKENS - trees)) + trees
        children = (large.join(classes.select("id", "sketch"), "id").withColumn("branch", F.explode(F.array(F.lit(0), F.lit(1))))
                    .select("id", "component", F.xxhash64("node", place, token(place.cast("int"))).alias("node"), F.col("members").alias("parent")))
        open_, depth = _in_open_nodes(children), depth + 1
        branches = divisible & (2 * F.col("members") * F.col("members") < F.col("parent") * F.col("parent")) & F.lit(depth < DEEPEST)
        leaves, large = leaves.union(open_.where(~branches).drop("parent")), open_.where(branches).drop("parent")
    members = _blocks(_different_nodes(leaves).join(classes.select("id", "n", "sketch"), "id")).checkpoint()
    buckets = F.pmod("node", F.lit(members.count() // BUCKET_ROWS + 1))
    nearest = members.groupBy(buckets).applyInPandas(_nearest(percent, likely), f"a {id_type}, b {id_type}")
    links = settled(confirmed(settled(nearest.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())))
    groups = connected_components(groups.toDF("a", "b").union(links))
    members = (members.drop("component").join(groups.toDF("id", "component"), "id", "left")
               .withColumn("component", F.coalesce("component", "id")))
    hopeful = _different_nodes(settled(members.groupBy(buckets).applyInPandas(_with_close_ones(percent, likely), f"id {id_type}, node long")))
    rest = (members.join(hopeful, ["id", "node"]).join(sets_of(hopeful.select("id").distinct()), "id")
            .groupBy(buckets).applyInPandas(_linked(percent, likely), f"a {id_type}, b {id_type}"))
    groups = connected_components(groups.toDF("a", "b").union(rest)).toDF("first", "component")

    first = classes.select("high", "low", F.col("id").alias("first")).join(groups, "first", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "first", "id"))
    return (sketched.select("id", "n", "high", "low").join(first, ["high", "low"], "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
                    (component == F.col("id")).alias("kept")))


def _in_open_nodes(rows: DataFrame) -> DataFrame:
    """The rows of nodes with more than one component, with the number of members."""
    nodes = settled(rows.groupBy("node").agg(F.count("*").alias("members"), F.min("component").alias("low"), F.max("component").alias("high"))
                    .where("low < high").select("node", "members"))
    return settled(rows.join(nodes, "node").select(*rows.columns, "members"))


def _different_nodes(rows: DataFrame) -> DataFrame:
    """The rows of one node for each set of members: close documents meet in most trees."""
    marks = [F.bit_xor(F.xxhash64(F.lit(k), "id")).alias(f"mark_{k}") for k in (0, 1)]
    nodes = rows.groupBy("node").agg(F.count("*").alias("members"), *marks).groupBy("members", "mark_0", "mark_1").agg(F.min("node").alias("node"))
    return settled(rows.join(nodes.select("node"), "node", "left_semi").select(*rows.columns))


def _blocks(leaves: DataFrame) -> DataFrame:
    """The rows with nodes that are still too large cut into blocks: each pair of
    blocks is a node of its own, so no task holds a large node whole."""
    blocks = F.ceil(F.col("members") / NODE_LIMIT).cast("int")
    cut = (leaves.withColumn("own", F.pmod(F.xxhash64("id"), blocks).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))))
    return cut.select("id", "component", "n", "sketch", F.xxhash64("node", F.least("own", "other"), F.greatest("own", "other")).alias("node"))


def _nodes(rows: pd.DataFrame, percent: int, likely: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Each row's place with those of later rows in its node that belong to other
    components and whose sizes and sketches allow a link, and the number of tokens
    shared with each. Rows are in node order."""
    tokens = np.frombuffer(b"".join(rows["sketch"]), np.uint32).reshape(-1, TOKENS)
    n, component = rows["n"].to_numpy(), rows["component"].to_numpy()
    edges = np.flatnonzero(np.diff(rows["node"].to_numpy())) + 1
    for start, end in zip([0, *edges], [*edges, len(rows)]):
        for k in range(start, end - 1):
            others = np.arange(k + 1, end)
            others = others[(component[others] != component[k]) & (np.minimum(n[others], n[k]) * 100 >= np.maximum(n[others], n[k]) * percent)]
            shared = (tokens[others] == tokens[k]).sum(axis=1)
            if (shared >= likely).any():
                yield k, others[shared >= likely], shared[shared >= likely]


def _nearest(percent: int, likely: int):
    """For each component in a node, the pair with another one that shares most tokens."""
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        most, partner = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        for k, others, shared in _nodes(rows, percent, likely):
            nearer = shared > most[others]
            most[others[nearer]], partner[others[nearer]] = shared[nearer], k
            if shared.max() > most[k]:
                most[k], partner[k] = shared.max(), others[shared.argmax()]
        best = (rows[["node", "component"]].assign(most=most).loc[most > 0]
                .sort_values("most", ascending=False, kind="stable").drop_duplicates(["node", "component"]).index.to_numpy())
        ids = rows["id"].to_numpy()
        return pd.DataFrame({"a": ids[best], "b": ids[partner[best]]})
    return find


def _with_close_ones(percent: int, likely: int):
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        found = np.zeros(len(rows), bool)
        for k, others, _ in _nodes(rows, percent, likely):
            found[k] = found[others] = True
        return rows.loc[found, ["id", "node"]]
    return find


def _linked(percent: int, likely: int):
    """Links that join components, confirmed on the full sets; of several links
    between two components in a node, one for each document is enough."""
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node", ignore_index=True)
        ids, component, sets = rows["id"].to_numpy(), rows["component"].to_numpy(), rows["shingles"].to_list()
        links = []
        for k, others, _ in _nodes(rows, percent, likely):
            values = np.concatenate([sets[x] for x in others])
            sizes = np.array([len(sets[x]) for x in others])
            own = np.sort(sets[k])
            hits = own[np.minimum(np.searchsorted(own, values), len(own) - 1)] == values
            shared = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
            similar = others[shared * (100 + percent) >= (sizes + len(own)) * percent]
            _, first = np.unique(component[similar], return_index=True)
            links += [(ids[k], ids[x]) for x in similar[first]]
        return pd.DataFrame(links, columns=["a", "b"])
    return find


def _shared_tokens(a: str, b: str):
    @F.pandas_udf("int")
    def count(left: pd.Series, right: pd.Series) -> pd.Series:
        x, y = (np.frombuffer(b"".join(s), np.uint32).reshape(-1, TOKENS) for s in (left, right))
        return pd.Series((x == y).sum(axis=1).astype(np.int32))
    return count(a, b)


class _WordHashes(dict):
    """Hashes of words, kept for the next time; starts anew when it is large."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 200_000:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes, words: int, hashes: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct runs of ``words`` words."""
    found = text.lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, found), np.uint64, len(found))
    width = min(words, len(codes))
    mixed = np.zeros(len(codes) - width + 1, np.uint64)
    for k in range(width):
        mixed = (mixed ^ codes[k:len(codes) - width + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def _sketches(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in slices(batches):
            sets = [shingle_set(x.as_py(), words, hashes) for x in pc.fill_null(batch["text"], "").cast(pa.binary())]
            n = np.array([len(x) for x in sets], np.int64)
            digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(x.tobytes()) for x in sets), np.int64).reshape(-1, 2)
            tokens = [_minwise(x).tobytes() if len(x) else b"" for x in sets]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(n), pa.array(digests[:, 0]), pa.array(digests[:, 1]), pa.array(tokens, pa.binary())],
                                             ["id", "n", "high", "low", "sketch"])
    return sketch


def _minwise(values: np.ndarray) -> np.ndarray:
    """The smallest value under each of ``TOKENS`` hash functions."""
    lowest = np.full(TOKENS, 0xFFFFFFFF, np.uint32)
    for part in np.array_split(values, len(values) // 4096 + 1):
        lowest = np.minimum(lowest, (part[None, :] * MULTIPLIERS[:, None] >> np.uint64(32)).min(axis=1).astype(np.uint32))
    return lowest


def _sets(words: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _WordHashes()
        for batch in slices(batches):
            sets = [shingle_set(x.as_py(), words, hashes).view(np.int64) for x in pc.fill_null(batch["text"], "").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])
    return collect
