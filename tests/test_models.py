"""Graph rank against an exact solve; model quality against simple baselines."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cabflow.operators.graph import pagerank
from cabflow.plans import trip_models, zone_models
from tests.conftest import data_dir


def _exact_rank(edges):
    nodes = sorted({u for u, _, _ in edges} | {v for _, v, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for u, v, w in edges:
        m[idx[u], idx[v]] += w
    out = m.sum(1)
    p = np.where(out[:, None] > 0, m / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    r = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    return {node: r[idx[node]] / r.sum() for node in nodes}


def test_pagerank_small_graph_with_dangling_node_and_self_loop(spark):
    # A made-up graph: node 4 has no out-edges, node 2 loops on itself.
    edges = [(1, 2, 3.0), (2, 2, 1.0), (2, 3, 1.0), (3, 1, 2.0), (3, 4, 1.0), (1, 4, 1.0)]
    df = spark.createDataFrame(edges, "src int, dst int, weight double")
    got = {r["node"]: r["rank"] for r in pagerank(df).collect()}
    exact = _exact_rank(edges)
    assert set(got) == set(exact)
    for k in exact:
        assert abs(got[k] - exact[k]) <= 1e-4 * exact[k]


def test_zone_flow_rank(spark, small_root):
    got = {r["location_id"]: r["rank"] for r in zone_models.zone_flow_rank(spark, small_root).collect()}
    from cabflow.sources.tables import trips
    e = [(r[0], r[1], float(r[2])) for r in trips(spark, small_root).groupBy("PULocationID", "DOLocationID").count().collect()]
    exact = _exact_rank(e)
    assert set(got) == set(exact)
    assert abs(sum(got.values()) - 1) < 1e-9
    for k in exact:
        assert abs(got[k] - exact[k]) <= 1e-4 * exact[k]


def test_zone_demand_clusters(spark, small_root):
    c = zone_models.zone_demand_clusters(spark, small_root).collect()
    from cabflow.sources.tables import trips
    zones = trips(spark, small_root).select("PULocationID").distinct().count()
    assert len(c) == zones and all(0 <= r["cluster"] < zone_models.CLUSTERS for r in c)
    assert sum(r["pickups"] for r in c) == trips(spark, small_root).count()
    assert all(1 <= r["peak_dow"] <= 7 and 0 <= r["peak_hour"] <= 23 for r in c)


def test_fare_model_beats_mean(spark, root):
    f = trip_models.fare_estimate_model(spark, root).toPandas()
    assert len(f) > 0
    tr = trip_models._trip_features(trip_models.trips(spark, root)).filter(
        "RateCodeID = 1 AND Fare_amount > 0 AND Trip_distance > 0 AND Trip_distance <= 100 AND minutes >= 1 AND minutes <= 180")
    mean = tr.filter(F.col("source_month").isin(trip_models.TRAIN_MONTHS)).agg(F.avg("Fare_amount")).first()[0]
    rmse = np.sqrt(((f.predicted_fare - f.Fare_amount) ** 2).mean())
    assert rmse <= 0.3 * np.sqrt(((mean - f.Fare_amount) ** 2).mean())
    assert len(f) == tr.filter(F.col("source_month") == trip_models.SCORE_MONTH).count()


def test_tip_model_auc(spark, root):
    p = trip_models.tip_propensity_model(spark, root).toPandas()
    assert p.probability.between(0, 1).all()
    r = p.probability.rank()
    pos = p.tipped.astype(bool)
    n1, n0 = pos.sum(), (~pos).sum()
    auc = (r[pos].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)
    assert auc >= 0.62


def test_demand_forecast_close_to_or_better_than_baseline(spark, root):
    p = trip_models.hourly_demand_forecast(spark, root).toPandas()
    assert len(p) == 2 * 720 and (p.predicted_trips >= 0).all()
    d = trip_models.hourly_demand(spark, root).toPandas()
    for frame in (p, d):
        frame["dow"], frame["h"] = frame.hour_start.dt.dayofweek, frame.hour_start.dt.hour
    base = d[d.hour_start < pd.Timestamp("2024-06-01")].groupby(["service", "dow", "h"]).trips.mean().rename("b")
    m = p.join(base, on=["service", "dow", "h"])
    for _, g in m.groupby("service"):
        assert (g.trips - g.predicted_trips).abs().mean() <= 1.05 * (g.trips - g.b).abs().mean()


def test_clusters_separate_demand_shapes_despite_sparse_zones(spark, tmp_path):
    """Invented pickups: ten zones busy on weekday mornings, ten on weekend nights, twenty with one pickup each."""
    from cabflow.sources.tables import trips
    zones = spark.range(40).select(F.col("id").cast("int").alias("zone"), F.when(F.col("id") < 20, 1500).otherwise(1).alias("n"))
    pickups = zones.select("zone", F.explode(F.sequence(F.lit(1), "n")).alias("k"))
    day = F.when(F.col("zone") < 10, F.col("k") % 5 + 1).otherwise(F.col("k") % 2 + 6)
    hour = F.when(F.col("zone") < 10, F.col("k") % 3 + 7).otherwise(F.when(F.col("zone") < 20, F.col("k") % 3 + 21).otherwise(F.col("zone") % 24))
    made = pickups.select("zone", F.make_timestamp_ntz(F.lit(2024), F.lit(1), day, hour, F.lit(0), F.lit(0)).alias("at"))
    for name in ("yellow_trips", "green_trips"):
        empty = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(0)
        rows = made if name == "yellow_trips" else made.limit(0)
        columns = {"PULocationID": F.col("zone"), "tpep_pickup_datetime": F.col("at")}
        rows.select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in empty.schema]).write.parquet(f"{tmp_path}/{name}.parquet")
    assert trips(spark, str(tmp_path)).count() == 20 * 1500 + 20
    found = {r["PULocationID"]: r["cluster"] for r in zone_models.zone_demand_clusters(spark, str(tmp_path), k=2).collect()}
    assert len(found) == 40
    assert len({found[z] for z in range(10)}) == len({found[z] for z in range(10, 20)}) == 1 and found[0] != found[10]
