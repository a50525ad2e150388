"""Trips joined to the hourly weather feed, and checks of the feed itself."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.timeparts import hour_start
from cabflow.operators.weather import attach_weather, clean_weather, weather_for_join
from cabflow.plans.trip_sql import TRIPS_CTE
from cabflow.schemas import TRIP_COLUMN_NAMES
from cabflow.session import bounded_broadcast
from cabflow.sources.tables import trips, weather_hourly

# The trip period the feed is checked against (whole hours, inclusive).
PERIOD_START = dt.datetime(2024, 1, 1, 0, 0)
PERIOD_END = dt.datetime(2024, 6, 30, 23, 0)


def enrich_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with the weather of its pickup hour and of its drop-off hour."""
    weather = weather_for_join(weather_hourly(spark, root))
    t = trips(spark, root).select(
        "*", hour_start("tpep_pickup_datetime").alias("pickup_hour_start"),
        hour_start("tpep_dropoff_datetime").alias("dropoff_hour_start"))
    out = attach_weather(t, weather)
    return out.select("service", *TRIP_COLUMN_NAMES, "source_month",
                      "pickup_condition", "pickup_temp_c", "pickup_precip_mm",
                      "dropoff_condition", "dropoff_temp_c", "dropoff_precip_mm")


ENRICH_WITH_WEATHER_SQL = TRIPS_CTE + """
, w AS (SELECT DISTINCT obs_hour, lower(trim(condition)) AS condition, temp_c, precip_mm FROM weather_hourly)
SELECT t.service, t.VendorID, t.tpep_pickup_datetime, t.tpep_dropoff_datetime, t.Passenger_count,
       t.Trip_distance, t.PULocationID, t.DOLocationID, t.RateCodeID, t.Payment_type, t.Fare_amount,
       t.Extra, t.MTA_tax, t.Improvement_surcharge, t.Tip_amount, t.Tolls_amount, t.Total_amount,
       t.Trip_type, t.source_month,
       p.condition AS pickup_condition, p.temp_c AS pickup_temp_c, p.precip_mm AS pickup_precip_mm,
       d.condition AS dropoff_condition, d.temp_c AS dropoff_temp_c, d.precip_mm AS dropoff_precip_mm
FROM trips t
LEFT JOIN w p ON date_trunc('hour', t.tpep_pickup_datetime) = p.obs_hour
LEFT JOIN w d ON date_trunc('hour', t.tpep_dropoff_datetime) = d.obs_hour
"""


def _observed_hours(spark: SparkSession, root: str) -> DataFrame:
    hours = weather_hourly(spark, root).select("obs_hour").distinct()
    return bounded_broadcast(hours, hours.count())


def pickups_without_weather(spark: SparkSession, root: str) -> DataFrame:
    """Per service, trips whose pickup hour or drop-off hour has no observation."""
    hours = _observed_hours(spark, root)
    t = trips(spark, root).select("service", hour_start("tpep_pickup_datetime").alias("pu"),
                                  hour_start("tpep_dropoff_datetime").alias("do"))
    pu = hours.select(F.col("obs_hour").alias("_pu"))
    do = hours.select(F.col("obs_hour").alias("_do"))
    t = t.join(pu, t["pu"] == pu["_pu"], "left").join(do, t["do"] == do["_do"], "left")
    return (t.groupBy("service")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(F.col("_pu").isNull()).alias("pickups_without_weather"),
                 F.count_if(F.col("_do").isNull()).alias("dropoffs_without_weather")))


PICKUPS_WITHOUT_WEATHER_SQL = TRIPS_CTE + """
, h AS (SELECT DISTINCT obs_hour FROM weather_hourly)
SELECT t.service, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE p.obs_hour IS NULL) AS pickups_without_weather,
       COUNT(*) FILTER (WHERE d.obs_hour IS NULL) AS dropoffs_without_weather
FROM trips t
LEFT JOIN h p ON date_trunc('hour', t.tpep_pickup_datetime) = p.obs_hour
LEFT JOIN h d ON date_trunc('hour', t.tpep_dropoff_datetime) = d.obs_hour
GROUP BY 1
"""


def weather_condition_demand(spark: SparkSession, root: str) -> DataFrame:
    """Observed hours, trips and trips per hour for each weather condition.

    Trips are first counted per pickup hour, so the join to the feed runs on
    one row per hour instead of one per trip.
    """
    weather = clean_weather(weather_hourly(spark, root)).select("obs_hour", "condition")
    per_hour = (trips(spark, root).select(hour_start("tpep_pickup_datetime").alias("hour"))
                .groupBy("hour").agg(F.count(F.lit(1)).alias("n")))
    joined = weather.join(per_hour, weather["obs_hour"] == per_hour["hour"], "left")
    return (joined.groupBy("condition")
            .agg(F.countDistinct("obs_hour").alias("hours"),
                 F.coalesce(F.sum("n"), F.lit(0).cast("bigint")).alias("trips"))
            .withColumn("trips_per_hour", F.col("trips") / F.col("hours")))


WEATHER_CONDITION_DEMAND_SQL = TRIPS_CTE + """
, w AS (SELECT DISTINCT obs_hour, lower(trim(condition)) AS condition FROM weather_hourly),
c AS (SELECT date_trunc('hour', tpep_pickup_datetime) AS hour, COUNT(*) AS n FROM trips GROUP BY 1)
SELECT w.condition, COUNT(DISTINCT w.obs_hour) AS hours, CAST(COALESCE(SUM(c.n), 0) AS BIGINT) AS trips,
       COALESCE(SUM(c.n), 0) / CAST(COUNT(DISTINCT w.obs_hour) AS DOUBLE) AS trips_per_hour
FROM w LEFT JOIN c ON w.obs_hour = c.hour
GROUP BY 1
"""


def hour_span(spark: SparkSession, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Every whole hour from ``start`` to ``end`` inclusive, generated on the executors."""
    n = int((end - start).total_seconds() // 3600) + 1
    base = F.lit(start.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    return spark.range(n).select((base + F.make_dt_interval(F.lit(0), F.col("id").cast("int"))).alias("obs_hour"))


def weather_feed_check(spark: SparkSession, root: str,
                       start: dt.datetime = PERIOD_START, end: dt.datetime = PERIOD_END) -> DataFrame:
    """Hours of the period with no observation, and hours observed more than once."""
    w = weather_hourly(spark, root)
    copies = w.groupBy("obs_hour").agg(F.count(F.lit(1)).alias("copies"))
    repeated = copies.filter(F.col("copies") >= 2).select("obs_hour", F.lit("repeated").alias("status"), "copies")
    missing = (hour_span(spark, start, end).join(copies.select("obs_hour"), "obs_hour", "left_anti")
               .select("obs_hour", F.lit("missing").alias("status"), F.lit(0).cast("bigint").alias("copies")))
    return missing.unionByName(repeated)


WEATHER_FEED_CHECK_SQL = """
WITH span AS (
    SELECT CAST(h AS TIMESTAMP) AS obs_hour
    FROM range(TIMESTAMP '2024-01-01 00:00:00', TIMESTAMP '2024-06-30 23:00:00' + INTERVAL 1 HOUR,
               INTERVAL 1 HOUR) t(h)
), c AS (SELECT obs_hour, COUNT(*) AS copies FROM weather_hourly GROUP BY 1)
SELECT s.obs_hour, 'missing' AS status, CAST(0 AS BIGINT) AS copies
FROM span s WHERE s.obs_hour NOT IN (SELECT obs_hour FROM c)
UNION ALL
SELECT obs_hour, 'repeated' AS status, copies FROM c WHERE copies >= 2
"""
