"""Groups of nearly equal vectors, found with an inverted multi-index."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.common import slices
from cabflow.llm.components import connected_components

SAMPLE = 20_000
QUERIES = 4_000
STEP = 0.01
FEW_LINKS = 50
CELL_ROWS = 500
SOUGHT_ROWS = 1_000
CELL_BITS = 35
# What rounding to double precision leaves open in a cosine.
ROUNDING = 4e-16


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                           least_cosine: float = 0.9, recall: float = 0.98, cell_vectors: int = 50, seed: int = 11) -> DataFrame:
    """One row for each vector with its links and its group.

    Vectors are linked if their cosine, in double precision, is at least
    ``least_cosine``. Returns the id under its own name, ``n_links`` (other vectors
    linked directly), ``component_id`` (the smallest id reachable by links, its own
    included) and ``kept`` (whether that is its own). Vectors that are null, empty,
    zero or hold null or non-finite components link with nothing, nor do rows with
    a null id, whose component is null. Vectors of different lengths aren't linked.
    Repeated rows are vectors of their own.

    The vectors of each length have an index of their own; where they are few, it
    is one cell, in which all are compared. Each half of the vectors has its own
    codebook, fitted on at most 20,000 of them; the product of both is a grid of
    cells. Every vector is stored in its
    nearest cell and sought in all cells that are farther by at most a certain
    distance, however many they are. That distance is the least that finds
    ``recall`` of the links of 4,000 sample vectors, which are compared with all
    vectors, and ``recall`` of each one's links on average, so that a large group
    doesn't decide for the others. A link that only one end's search finds counts
    for both. Vectors of equal direction are indexed once. Both the vectors stored
    in a cell and those sought there are cut into blocks, which many tasks compare;
    these return counts and the smallest id reached instead of pairs. Ids are numbers.
    """
    spark = vectors.sparkSession
    valid = (F.size(vector_col) > 0) & ~F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(vector_col, lambda x: x != 0)
    numbers = F.col(vector_col).cast("array<double>")
    largest = F.array_max(F.transform(numbers, F.abs))
    scaled = vectors.select(F.col(id_col).alias("id"), F.when(valid, numbers).alias("vector"), F.when(valid, largest).alias("largest"))
    rows = scaled.select("id", F.transform("vector", lambda x: x / F.col("largest")).alias("vector"))
    id_type = rows.schema["id"].dataType.simpleString()
    classes = (rows.where("id is not null and vector is not null").groupBy("vector")
               .agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint())
    grids = {}
    common = classes.groupBy(F.size("vector").alias("width")).count().where(F.col("count") >= 2.25 * cell_vectors)
    for width, count in common.collect():
        usable, order = classes.where(F.size("vector") == width), F.xxhash64(F.lit(seed), "id")
        drawn = usable.where(F.pmod(order, F.lit(1 << 30)) <= 2 * SAMPLE / count * (1 << 30)).orderBy(order)
        [found] = drawn.select("id", "vector").limit(SAMPLE).toArrow().combine_chunks().to_batches()
        sample, ids = _batch_units(found), found["id"].to_numpy(zero_copy_only=False)
        halves = tuple(_codebook(half, round((count / cell_vectors) ** 0.5), seed) for half in np.split(sample, [width // 2], axis=1))
        grids[width] = halves, _search_slack(usable, ids[:QUERIES], sample[:QUERIES], halves, least_cosine, recall, seed)
    index = spark.sparkContext.broadcast(grids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = pc.list_value_length(batch["vector"]).to_numpy(zero_copy_only=False)
            for width in np.unique(widths).tolist():
                own = batch.filter(pa.array(widths == width))
                cells = [(width << CELL_BITS) + found for found in nearest_cells(_batch_units(own), *_grid(index.value, width))]
                yield pa.RecordBatch.from_arrays([own["id"], own["copies"], own["vector"], pa.array(cells, pa.list_(pa.int64()))],
                                                 ["id", "copies", "vector", "cells"])

    placed = classes.select("id", "copies", "vector").mapInArrow(assign, f"id {id_type}, copies long, vector array<double>, cells array<long>").checkpoint()
    parts = comparison_parts(placed)
    buckets = parts.count() // 50_000 + 1

    def verify(bucket: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, own in bucket.groupby("part", sort=False):
            is_stored = own["stored"].to_numpy()
            ids, copies, units = own["id"].to_numpy(), own["copies"].to_numpy(), _unit(np.stack(own["vector"]))
            entry = np.flatnonzero(is_stored)
            homes = own["cell"].to_numpy() % (1 << CELL_BITS)
            searched = searched_cells(units[entry], *_grid(index.value, units.shape[1]))
            query = np.flatnonzero(~is_stored)
            near = linked(units[query], units[entry], least_cosine) & (ids[query][:, None] != ids[entry])
            one_way = near & ~searched(homes[query])
            first = _lowest_reached(near, ids[query], ids[entry])
            found.append(pd.DataFrame({"a": np.concatenate([ids[query], ids[entry]]), "b": first,
                                       "n": np.concatenate([near @ copies[entry], copies[query] @ one_way])}))
        found = pd.concat(found)
        return found[(found["n"] > 0) | (found["a"] != found["b"])]

    links = (parts.groupBy(F.pmod("part", F.lit(buckets)))
             .applyInPandas(verify, f"a {id_type}, b {id_type}, n long").checkpoint())
    degrees = links.groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("degree"))
    groups = connected_components(links).toDF("first", "component")
    found = (classes.withColumnRenamed("id", "first").join(degrees, "first", "left").join(groups, "first", "left")
             .select("vector", "first", F.coalesce("component", "first").alias("component"),
                     (F.coalesce("degree", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    keyed = rows.withColumn("vector", F.when(F.col("id").isNotNull(), F.col("vector")))
    return keyed.join(found, "vector", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))


def comparison_parts(placed: DataFrame) -> DataFrame:
    """The vectors to compare, by ``part``: about 500 of those stored in a cell and
    1,000 of those sought there. ``cell`` is each one's nearest."""
    visits = placed.select(F.posexplode("cells").alias("rank", "cell"))
    blocks = (visits.groupBy("cell").agg(F.ceil(F.count_if(F.col("rank") == 0) / CELL_ROWS).alias("stores"), F.ceil(F.count("*") / SOUGHT_ROWS).alias("searches"))
              .where("stores > 0"))
    rows = placed.select("id", "copies", "vector", F.col("cells")[0].alias("cell"), F.posexplode("cells").alias("rank", "place"))
    joined = rows.join(blocks.withColumnRenamed("cell", "place"), "place")

    def dealt(stored: bool, own: str, others: str) -> DataFrame:
        block = [F.pmod(F.xxhash64("id"), F.col(own)), F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1))]
        found = (joined.where("rank = 0") if stored else joined).select("*", block[0].alias("own"), block[1].alias("other"))
        return found.select("id", "copies", "vector", "cell", F.lit(stored).alias("stored"),
                            F.xxhash64("place", *(("own", "other") if stored else ("other", "own"))).alias("part"))
    return dealt(True, "stores", "searches").union(dealt(False, "searches", "stores"))


def linked(left: np.ndarray, right: np.ndarray, least_cosine: float) -> np.ndarray:
    """Which unit vectors of the left (rows) and right (columns) have at least this
    cosine. Close cases are added up again without rounding between the terms."""
    cosines = left @ right.T
    near = cosines >= least_cosine
    for i, j in zip(*np.nonzero(np.abs(cosines - least_cosine) < 1e-12)):
        near[i, j] = math.fsum(left[i] * right[j]) >= least_cosine - ROUNDING
    return near


def _grid(grids: dict, width: int) -> tuple[tuple[np.ndarray, np.ndarray], float]:
    """Codebooks and search distance for vectors of a length; one cell if they are few."""
    return grids.get(width) or ((np.zeros((1, width // 2)), np.zeros((1, width - width // 2))), 0.0)


def _lowest_reached(near: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest id that each row, then each column, of a link matrix reaches."""
    highest = max(left.max(initial=0), right.max(initial=0))
    while True:
        by_row = np.minimum(left, np.where(near, right, highest).min(axis=1, initial=highest))
        by_column = np.minimum(right, np.where(near, by_row[:, None], highest).min(axis=0, initial=highest))
        if (by_row == left).all() and (by_column == right).all():
            return np.concatenate([left, right])
        left, right = by_row, by_column


def nearest_cells(units: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray], slack: float) -> list[np.ndarray]:
    """For each vector, the grid cells whose distance exceeds that of the nearest
    one by at most ``slack``, nearest first.

    A cell's distance is the sum of both halves' squared distances. Only codes
    that are near enough together with the other half's nearest are combined.
    """
    cells = []
    for left, right in zip(*code_distances(units, codebooks)):
        bound = left.min() + right.min() + slack
        i, j = np.flatnonzero(left + right.min() <= bound), np.flatnonzero(left.min() + right <= bound)
        sums = left[i][:, None] + right[j]
        inside = np.flatnonzero(sums <= bound)
        inside = inside[np.argsort(sums.ravel()[inside], kind="stable")]
        cells.append(i[inside // len(j)] * len(right) + j[inside % len(j)])
    return cells


def searched_cells(units: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray], slack: float) -> Callable[[np.ndarray], np.ndarray]:
    """Tells for given cells (rows) which of the vectors (columns) are sought there,
    just as ``nearest_cells`` does."""
    left, right = code_distances(units, codebooks)
    bound = left.min(axis=1) + right.min(axis=1) + slack
    return lambda cells: (left[:, cells // right.shape[1]] + right[:, cells % right.shape[1]] <= bound[:, None]).T


def code_distances(units: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray]) -> list[np.ndarray]:
    """Squared distances of each half to its codes. A vector's are the same to the
    last bit in whatever company it comes."""
    halves = np.split(units, [codebooks[0].shape[1]], axis=1)
    return [np.stack([((half - code) ** 2).sum(axis=1) for code in book], axis=1) for half, book in zip(halves, codebooks)]


def _batch_units(batch: pa.RecordBatch) -> np.ndarray:
    return _unit(batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1))


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _codebook(points: np.ndarray, codes: int, seed: int) -> np.ndarray:
    """Centres of k-means over the points, from a random start."""
    random = np.random.default_rng(seed)
    centres = points[random.permutation(len(points))[:codes]]
    for _ in range(8):
        nearest = np.argmin((centres ** 2).sum(1) - 2 * points @ centres.T, axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _search_slack(vectors: DataFrame, ids: np.ndarray, queries: np.ndarray, codebooks: tuple[np.ndarray, np.ndarray],
                  least_cosine: float, recall: float, seed: int) -> float:
    """How much farther than the nearest cell a search must go to meet ``recall``.

    All vectors are compared with the queries; tasks return counts by query and
    distance, in steps of 0.01. If the queries have few links, queries turned by
    the widest angle of a link stand in for linked vectors too.
    """
    shared = vectors.sparkSession.sparkContext.broadcast((ids, queries, codebooks, code_distances(queries, codebooks)))

    def steps(query: np.ndarray, units: np.ndarray, entry: np.ndarray) -> np.ndarray:
        codebooks, (left, right) = shared.value[2:]
        i, j = (d.argmin(axis=1)[entry] for d in code_distances(units, codebooks))
        nearest = left.min(axis=1) + right.min(axis=1)
        return np.ceil((left[query, i] + right[query, j] - nearest[query]) / STEP).astype(np.int64)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = shared.value[:2]
        for batch in slices(batches):
            units = _batch_units(batch)
            q, e = np.nonzero((queries @ units.T >= least_cosine) & (ids[:, None] != batch["id"].to_numpy()))
            found = pd.DataFrame({"query": q, "step": steps(q, units, e), "n": 1}).groupby(["query", "step"], as_index=False).sum()
            yield pa.RecordBatch.from_pandas(found.astype("int64"), preserve_index=False)

    links = (vectors.select("id", "vector").mapInArrow(compare, "query long, step long, n long")
             .groupBy("query", "step").agg(F.sum("n").alias("n")).toPandas())
    least = 0
    if links["n"].sum() < FEW_LINKS:
        across = np.random.default_rng(seed).normal(size=queries.shape)
        across -= (across * queries).sum(axis=1, keepdims=True) * queries
        across /= np.maximum(np.linalg.norm(across, axis=1, keepdims=True), 1e-300)
        turned = least_cosine * queries + (1 - least_cosine ** 2) ** 0.5 * across
        least = np.quantile(steps(every := np.arange(len(queries)), turned, every), recall, method="higher")
    if len(links):
        links["share"] = links["n"] / links.groupby("query")["n"].transform("sum")
        met = links.groupby("step")[["n", "share"]].sum().sort_index().cumsum()
        least = max(least, met.index[(met >= recall * met.iloc[-1] - 1e-9).all(axis=1)][0])
    return float(least * STEP)
