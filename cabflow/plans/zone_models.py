"""Zone graph rank and zone demand clusters."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.timeparts import dow_of, hour_of
from cabflow.operators.graph import pagerank
from cabflow.sources.tables import trips

CLUSTERS = 6
CLUSTER_SEED = 7
# How many pickups at the city's usual hours are added to each zone's own.
PRIOR_PICKUPS = 500


def zone_flow_rank(spark: SparkSession, root: str) -> DataFrame:
    """Each zone's stationary rank in the trip flow graph (damping 0.85).

    Edge weight from pickup zone u to drop-off zone v is the number of trips
    of both services, self-loops included; trips are aggregated to edges
    before any iteration, so the iterations run on at most zones^2 rows.
    """
    edges = (trips(spark, root).groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
             .agg(F.count(F.lit(1)).cast("double").alias("weight")).checkpoint())
    ranks = pagerank(edges)
    return ranks.select(F.col("node").cast("int").alias("location_id"), "rank")


def zone_demand_clusters(spark: SparkSession, root: str, k: int = CLUSTERS, seed: int = CLUSTER_SEED) -> DataFrame:
    """Cluster pickup zones by the shape of their weekly demand.

    Each zone's pickups over both services are counted in the 168 hours of
    the week (weekday x hour of day) and divided by the zone's total, so
    zones cluster by when they are busy rather than by how busy they are.
    ``PRIOR_PICKUPS`` at the city's usual hours are added first, which keeps zones
    with few pickups near the average instead of in clusters of their own.
    k-means runs on those profile vectors, weighted by pickups. Output: zone, cluster, pickups,
    the busiest weekday and hour, and the weekend share of pickups.
    """
    slots = trips(spark, root).select(
        "PULocationID", ((dow_of("tpep_pickup_datetime") - 1) * 24 + hour_of("tpep_pickup_datetime")).alias("slot"))
    counts = slots.groupBy("PULocationID", "slot").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    # At most 168 rows, one for each hour of the week.
    city = {r["slot"]: r["n"] for r in counts.groupBy("slot").agg(F.sum("n").alias("n")).collect()}
    total = max(1, sum(city.values()))
    usual = F.array(*[F.lit(PRIOR_PICKUPS * city.get(slot, 0) / total) for slot in range(168)])
    # One row per zone with its 168 weekly hour counts (a bounded map per zone).
    per_zone = counts.groupBy("PULocationID").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "n"))).alias("m"), F.sum("n").alias("pickups"))
    arr = F.transform(F.sequence(F.lit(0), F.lit(167)), lambda i: F.coalesce(F.element_at("m", i), F.lit(0)))
    prof = per_zone.select("PULocationID", "pickups", arr.alias("_arr"))
    prof = prof.select("PULocationID", "pickups", "_arr",
                       array_to_vector(F.zip_with("_arr", usual, lambda own, prior: (own + prior) / (F.col("pickups") + PRIOR_PICKUPS))).alias("features"),
                       (F.aggregate(F.slice("_arr", 121, 48), F.lit(0).cast("bigint"), lambda a, x: a + x)
                        / F.col("pickups")).alias("weekend_share"))
    features = prof.checkpoint()  # one row per zone
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", weightCol="pickups").fit(features)
    clustered = model.transform(features)
    peak = F.array_position(F.col("_arr"), F.array_max("_arr")) - 1
    return clustered.select(
        "PULocationID", F.col("cluster").cast("int"), F.col("pickups").cast("bigint"),
        (F.floor(peak / 24) + 1).cast("int").alias("peak_dow"), (peak % 24).cast("int").alias("peak_hour"),
        "weekend_share")
