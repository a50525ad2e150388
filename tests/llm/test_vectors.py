import numpy as np
from pyspark.sql import functions as F

from cabflow.llm.vectors import comparison_parts, linked, near_duplicate_vectors, nearest_cells
from tests.llm.rows import by_id
from tests.llm.test_near_dup import groups


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(300, 16))
    near = centres[:80] + rng.normal(size=(80, 16)) * 0.2
    vectors = np.concatenate([centres, near, centres[:20], np.repeat(centres[:1], 30, axis=0), centres[5:6] * 3]).astype(np.float32)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    rows += [(1000, None), (1001, []), (1002, [0.0] * 16), (1003, [float("nan")] + [1.0] * 15), (1004, [1.0, None]), (1005, [1.0, 2.0])]
    found = by_id(near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), cell_vectors=20), "n_links", "component_id", "kept", key="vec_id")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(unit @ unit.T >= 0.9 - 1e-12)) if a != b]
    lowest = groups(range(len(vectors)), links)
    counts = np.bincount([a for a, _ in links], minlength=len(vectors))
    assert sum(found[k][0] for k in lowest) >= 0.95 * len(links)
    assert all(found[k][0] <= counts[k] for k in lowest)
    assert sum(found[k][1] == low for k, low in lowest.items()) >= 0.98 * len(lowest)
    assert all(found[k] == (0, k, True) for k in range(1000, 1006))


def test_cells_come_in_order_of_distance():
    rng = np.random.default_rng(2)
    books = rng.normal(size=(2, 7, 4))
    for unit, cells in zip(points := rng.normal(size=(20, 8)), nearest_cells(points, tuple(books), np.inf)):
        distances = ((books[0] - unit[:4]) ** 2).sum(1)[:, None] + ((books[1] - unit[4:]) ** 2).sum(1)
        assert sorted(cells) == list(range(49)) and np.allclose(distances.ravel()[cells], np.sort(distances.ravel()))
        within = nearest_cells(unit[None], tuple(books), 5.0)[0]
        assert list(within) == list(cells[:len(within)]) and len(within) == (distances <= distances.min() + 5).sum()


def test_large_group_of_close_vectors_keeps_its_links(spark):
    rng = np.random.default_rng(3)
    group = rng.normal(size=12) + rng.normal(size=(1500, 12)) * 0.25
    pairs = np.repeat(rng.normal(size=(100, 12)), 2, axis=0) + rng.normal(size=(200, 12)) * 0.02
    vectors = np.concatenate([group, pairs])
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    found = by_id(near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), cell_vectors=1), "n_links", key="vec_id")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    counts = (unit @ unit.T >= 0.9 - 1e-12).sum(axis=1) - 1
    links = np.array([found[k][0] for k in range(len(vectors))])
    assert links.sum() >= 0.97 * counts.sum() and links[1500:].sum() >= 0.95 * counts[1500:].sum()


def test_odd_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    found = near_duplicate_vectors(spark.createDataFrame([(None, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0])], schema)).collect()
    assert sorted((r["vec_id"] or 0, r["n_links"], r["component_id"] or 0) for r in found) == [(0, 0, 0), (2, 1, 2), (2, 1, 2)]


def test_both_ends_count_a_link(spark):
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(400, 12)), 2, axis=0) + rng.normal(size=(800, 12)) * 0.2
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9 - 1e-12
    alone = [k for k in range(0, 800, 2) if linked[k].sum() == linked[k + 1].sum() == 2 and linked[k, k + 1]]
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = by_id(near_duplicate_vectors(rows, recall=0.8, cell_vectors=2), "n_links", "component_id", key="vec_id")
    assert len(alone) > 100 and all(found[k] == found[k + 1] or found[k][0] == found[k + 1][0] == 0 for k in alone)
    assert any(found[k][0] for k in alone)


def test_large_cells_are_compared_in_bounded_parts(spark):
    placed = spark.range(6000).selectExpr("id", "1L as copies", "array(1D, id) as vector", "if(id < 5000, array(3L, 4L), array(4L, 3L, 9L)) as cells")
    sizes = comparison_parts(placed).groupBy("part").agg({"stored": "count"}).toDF("part", "n").collect()
    assert len(sizes) == 10 * 6 + 2 * 6 and max(r["n"] for r in sizes) < 2000
    pairs = comparison_parts(placed).groupBy("part").agg(F.count_if("stored").alias("s"), F.count_if(~F.col("stored")).alias("q"))
    assert pairs.agg(F.sum(F.col("s") * F.col("q"))).first()[0] == 6000 * 6000


def test_multiples_of_a_vector_are_copies(spark):
    rows = [(k, [k * 1.0, k * -3.0, 0.0 * k]) for k in range(1, 9)] + [(9, [-1.0, 3.0, 0.0])]
    found = by_id(near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")), "n_links", "component_id", key="vec_id")
    assert found == {k: (7, 1) for k in range(1, 9)} | {9: (0, 9)}


def test_each_length_is_compared_with_itself(spark):
    rng = np.random.default_rng(5)
    vectors = []
    for width, count in ((8, 400), (5, 300), (3, 40), (1, 3)):
        centres = rng.normal(size=(count // 2, width))
        vectors += [*centres, *(centres + rng.normal(size=centres.shape) * 0.1)]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    found = by_id(near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), recall=0.999, cell_vectors=50), "n_links", key="vec_id")
    units = [v / np.linalg.norm(v) for v in vectors]
    counts = [sum(len(u) == len(v) and u @ v >= 0.9 for v in units) - 1 for u in units]
    few = [k for k, v in enumerate(vectors) if len(v) < 5]
    assert [found[k][0] for k in few] == [counts[k] for k in few]
    for width in (8, 5):
        own = [k for k, v in enumerate(vectors) if len(v) == width]
        assert sum(counts[k] for k in own) >= sum(found[k][0] for k in own) >= 0.97 * sum(counts[k] for k in own) > 0


def test_the_least_cosine_itself_links_and_less_does_not():
    def units(*rows):
        return np.array(rows, float) / np.linalg.norm(np.array(rows, float), axis=1, keepdims=True)
    turned = [[0.9 + d, (1 - (0.9 + d) ** 2) ** 0.5, 0, 0] for d in (1e-13, -1e-13, -1e-14, 1e-3, -1e-3)]
    assert linked(units([1, 0, 0, 0]), units([9, 3, 3, 1], *turned), 0.9).tolist() == [[True, True, False, False, True, False]]
