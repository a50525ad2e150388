"""Ranks of a flow graph."""

import pytest

from cabflow.operators.graph import pagerank


def test_raises_when_ranks_do_not_settle(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 1.0), (3, 1, 2.0), (1, 3, 1.0)], "src int, dst int, weight double")
    with pytest.raises(RuntimeError):
        pagerank(edges, tol=1e-15, max_iter=5)
    ranks = {r["node"]: r["rank"] for r in pagerank(edges).collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-9 and ranks[3] > ranks[2]
