"""Jobs for planning the fleet: cabs occupied at the same time, and the demand of
every zone hour by hour as a dataset for prediction."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.timeparts import dow_of, hour_of, hour_start, micros_between
from cabflow.operators.weather import weather_for_join
from cabflow.plans.trip_sql import TRIPS_CTE
from cabflow.plans.weather_reports import hour_span
from cabflow.session import bounded_broadcast, work_dir
from cabflow.sinks.files import read_parquet, write_avro, write_parquet
from cabflow.sources.tables import trips, weather_hourly

HOUR = 3_600_000_000  # in microseconds
DEMAND_START = dt.datetime(2024, 1, 1, 0, 0)
DEMAND_END = dt.datetime(2024, 6, 30, 23, 0)


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def occupied_cabs(rides: DataFrame) -> DataFrame:
    """Cabs occupied at once per ``service`` and wall-clock hour: the peak and the mean.

    A trip occupies a cab from its pickup until just before its drop-off; without
    time between them it occupies none. Starts and ends are first added up per
    instant. The balance of whole hours, one row each, carries running numbers from
    hour to hour, so each hour's instants are followed on their own. Hours that trips
    only pass through are filled in.
    """
    riding = rides.where("tpep_dropoff_datetime > tpep_pickup_datetime")
    change = F.explode(F.array(F.struct(F.col("tpep_pickup_datetime").alias("at"), F.lit(1).alias("cabs")),
                               F.struct(F.col("tpep_dropoff_datetime").alias("at"), F.lit(-1).alias("cabs"))))
    micros = micros_between(_epoch(), F.col("change.at"))
    changes = (riding.select("service", change.alias("change")).select("service", F.floor(micros / HOUR).alias("hour"), F.pmod(micros, F.lit(HOUR)).alias("place"), "change.cabs")
               .groupBy("service", "hour", "place").agg(F.sum("cabs").alias("cabs")))

    in_order = Window.partitionBy("service").orderBy("hour")
    hours = (changes.groupBy("service", "hour").agg(F.sum("cabs").alias("net"))
             .select("service", "hour", F.sum("net").over(in_order).alias("after"), "net", F.lead("hour").over(in_order).alias("next")))
    opening = hours.select("service", "hour", F.lit(0).cast("long").alias("place"), (F.col("after") - F.col("net")).alias("cabs"))
    steps = changes.unionByName(opening).groupBy("service", "hour", "place").agg(F.sum("cabs").alias("cabs"))
    within = Window.partitionBy("service", "hour").orderBy("place")
    followed = steps.select("service", "hour", F.sum("cabs").over(within).alias("cabs"),
                            (F.coalesce(F.lead("place").over(within), F.lit(HOUR)) - F.col("place")).alias("lasting"))
    busy = followed.groupBy("service", "hour").agg(F.max("cabs").alias("peak_cabs"), (F.sum(F.col("cabs") * F.col("lasting")) / HOUR).alias("mean_cabs"))
    between = (hours.where("after > 0 and next > hour + 1")
               .select("service", F.explode(F.sequence(F.col("hour") + 1, F.col("next") - 1)).alias("hour"), F.col("after").alias("peak_cabs"), F.col("after").cast("double").alias("mean_cabs")))
    start = _epoch() + F.make_dt_interval(F.lit(0), F.col("hour").cast("int"))
    return busy.where("peak_cabs > 0").unionByName(between).select("service", start.alias("hour_start"), "peak_cabs", "mean_cabs")


def occupied_cabs_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Cabs occupied at the same time in every hour, at the peak and on average, per service."""
    return occupied_cabs(trips(spark, root))


# Counts the cabs at the start of every hour and at every pickup, where peaks occur.
OCCUPIED_CABS_SQL = TRIPS_CTE + """
, t AS (SELECT service, tpep_pickup_datetime AS a, tpep_dropoff_datetime AS b FROM trips WHERE tpep_dropoff_datetime > tpep_pickup_datetime),
shares AS (
    SELECT service, h AS hour_start, epoch_us(least(b, h + INTERVAL 1 HOUR)) - epoch_us(greatest(a, h)) AS part
    FROM (SELECT *, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM t)
),
hours AS (SELECT service, hour_start, SUM(part) / 3600000000.0 AS mean_cabs FROM shares GROUP BY 1, 2),
instants AS (SELECT service, hour_start AS at FROM hours UNION SELECT service, a FROM t),
counts AS (SELECT i.service, i.at, COUNT(*) AS n FROM instants i JOIN t ON t.service = i.service AND t.a <= i.at AND t.b > i.at GROUP BY 1, 2)
SELECT h.service, CAST(h.hour_start AS TIMESTAMP) AS hour_start, MAX(c.n) AS peak_cabs, CAST(ANY_VALUE(h.mean_cabs) AS DOUBLE) AS mean_cabs
FROM hours h JOIN counts c ON c.service = h.service AND date_trunc('hour', c.at) = h.hour_start GROUP BY 1, 2
"""


def zone_demand(rides: DataFrame, weather: DataFrame, start: dt.datetime = DEMAND_START, end: dt.datetime = DEMAND_END) -> DataFrame:
    """Pickups of every zone in every hour from ``start`` to ``end``, quiet hours
    included, with the zone's pickups one hour, day and week earlier, calendar parts
    and the hour's weather.

    Trips are counted before they meet the grid, which has one row for each zone and
    hour of the calendar. ``weather`` has one row for each observed hour.
    """
    span = hour_span(rides.sparkSession, start, end).withColumnRenamed("obs_hour", "hour_start")
    counts = (rides.select("PULocationID", hour_start("tpep_pickup_datetime").alias("hour_start"))
              .groupBy("PULocationID", "hour_start").agg(F.count("*").alias("pickups")))
    hours = int((end - start).total_seconds() // 3600) + 1
    counts = counts.join(bounded_broadcast(span, hours), "hour_start", "left_semi")
    first = F.lit(start.isoformat(" ")).cast("timestamp_ntz")
    grid = (counts.select("PULocationID").distinct().withColumn("place", F.explode(F.sequence(F.lit(0), F.lit(hours - 1))))
            .select("PULocationID", (first + F.make_dt_interval(F.lit(0), F.col("place"))).alias("hour_start")))
    dense = grid.join(counts, ["PULocationID", "hour_start"], "left").fillna(0, ["pickups"])
    earlier = Window.partitionBy("PULocationID").orderBy("hour_start")  # the hours of one zone's calendar
    lagged = dense.withColumns({f"prev_{name}": F.lag("pickups", n).over(earlier) for name, n in (("hour", 1), ("day", 24), ("week", 168))})
    return (lagged.withColumns({"hour": hour_of("hour_start"), "dow": dow_of("hour_start").cast("int")})
            .join(weather.withColumnRenamed("obs_hour", "hour_start"), "hour_start", "left")
            .select("PULocationID", "hour_start", "pickups", "prev_hour", "prev_day", "prev_week", "hour", "dow", "condition", "temp_c", "precip_mm", "wind_kph"))


def zone_demand_dataset(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Build the demand of every zone and hour, store it as Parquet and as Avro, and read it back."""
    out = out_root or work_dir(spark, "zone_demand_dataset")
    write_parquet(zone_demand(trips(spark, root), weather_for_join(weather_hourly(spark, root))), f"{out}/parquet")
    stored = read_parquet(spark, f"{out}/parquet")
    write_avro(stored, f"{out}/avro")
    return stored


ZONE_DEMAND_SQL = TRIPS_CTE + """
, w AS (SELECT DISTINCT obs_hour, lower(trim(condition)) AS condition, temp_c, precip_mm, wind_kph FROM weather_hourly),
c AS (SELECT PULocationID, date_trunc('hour', tpep_pickup_datetime) AS h, COUNT(*) AS n FROM trips
      WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01' AND tpep_pickup_datetime < TIMESTAMP '2024-07-01' GROUP BY 1, 2),
span AS (SELECT unnest(generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-06-30 23:00:00', INTERVAL 1 HOUR)) AS h),
g AS (SELECT z.PULocationID, s.h, COALESCE(c.n, 0) AS n FROM (SELECT DISTINCT PULocationID FROM c) z CROSS JOIN span s
      LEFT JOIN c ON c.PULocationID = z.PULocationID AND c.h = s.h)
SELECT a.PULocationID, a.h AS hour_start, a.n AS pickups, p.n AS prev_hour, d.n AS prev_day, k.n AS prev_week,
       CAST(hour(a.h) AS INTEGER) AS hour, CAST(isodow(a.h) AS INTEGER) AS dow, w.condition, w.temp_c, w.precip_mm, w.wind_kph
FROM g a LEFT JOIN g p ON p.PULocationID = a.PULocationID AND p.h = a.h - INTERVAL 1 HOUR
LEFT JOIN g d ON d.PULocationID = a.PULocationID AND d.h = a.h - INTERVAL 1 DAY
LEFT JOIN g k ON k.PULocationID = a.PULocationID AND k.h = a.h - INTERVAL 7 DAY
LEFT JOIN w ON w.obs_hour = a.h
"""
