"""Trip reports over wall-clock pickup and drop-off times.

All time parts come from the stored wall-clock fields (see
``cabflow.functions.timeparts``), so every report is the same under any
session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.money import cents
from cabflow.functions.timeparts import (
    day_name_of, dow_of, hour_of, hour_start, micros_between, time_of_day, wall_date, year_month,
)
from cabflow.operators.profiles import time_profile
from cabflow.plans.trip_sql import TRIPS_CTE
from cabflow.sources.tables import trips

_HOUR_US = 3_600_000_000
_DAY_US = 24 * _HOUR_US


def trips_by_pickup_hour(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean distance and revenue per service and pickup hour of day."""
    return time_profile(trips(spark, root), "hour").select(
        "service", F.col("pickup_hour").cast("int"), "trips", "avg_distance", "total_cents")


PICKUP_HOUR_PROFILE_SQL = TRIPS_CTE + """
SELECT service, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       COUNT(*) AS trips, AVG(Trip_distance) AS avg_distance,
       CAST(SUM(CAST(ROUND(Total_amount * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM trips GROUP BY 1, 2
"""


def trips_by_pickup_weekday(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean distance and revenue per service and pickup weekday (Monday 1)."""
    return time_profile(trips(spark, root), "dow").select(
        "service", F.col("pickup_dow").cast("int"), "day_name", "trips", "avg_distance", "total_cents")


PICKUP_WEEKDAY_PROFILE_SQL = TRIPS_CTE + """
SELECT service, CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS pickup_dow,
       dayname(tpep_pickup_datetime) AS day_name,
       COUNT(*) AS trips, AVG(Trip_distance) AS avg_distance,
       CAST(SUM(CAST(ROUND(Total_amount * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM trips GROUP BY 1, 2, 3
"""


def trips_by_weekday_hour(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean distance and revenue per service, pickup weekday and hour."""
    return time_profile(trips(spark, root), "dow_hour").select(
        "service", F.col("pickup_dow").cast("int"), F.col("pickup_hour").cast("int"),
        "trips", "avg_distance", "total_cents")


WEEKDAY_HOUR_PROFILE_SQL = TRIPS_CTE + """
SELECT service, CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS pickup_dow,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       COUNT(*) AS trips, AVG(Trip_distance) AS avg_distance,
       CAST(SUM(CAST(ROUND(Total_amount * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM trips GROUP BY 1, 2, 3
"""


def trips_by_pickup_week(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean distance and revenue per service and week, labelled by its closing Sunday."""
    return time_profile(trips(spark, root), "week").select(
        "service", "week_ending", "trips", "avg_distance", "total_cents")


PICKUP_WEEK_PROFILE_SQL = TRIPS_CTE + """
SELECT service,
       CAST(tpep_pickup_datetime AS DATE) + CAST(7 - isodow(tpep_pickup_datetime) AS INTEGER) AS week_ending,
       COUNT(*) AS trips, AVG(Trip_distance) AS avg_distance,
       CAST(SUM(CAST(ROUND(Total_amount * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM trips GROUP BY 1, 2
"""


def add_time_parts(df: DataFrame) -> DataFrame:
    """Hour, 'HH:mm:ss' time and weekday parts of pickup and drop-off."""
    cols = []
    for prefix, ts in (("pickup", "tpep_pickup_datetime"), ("dropoff", "tpep_dropoff_datetime")):
        cols += [hour_of(ts).cast("int").alias(f"{prefix}_hour"),
                 time_of_day(ts).alias(f"{prefix}_time"),
                 dow_of(ts).cast("int").alias(f"{prefix}_dow"),
                 day_name_of(ts).alias(f"{prefix}_day_name")]
    return df.select("*", *cols)


def trips_with_time_parts(spark: SparkSession, root: str) -> DataFrame:
    """Every trip with hour-of-day, time-of-day and day-of-week columns for both ends."""
    return add_time_parts(trips(spark, root).select(
        "service", "tpep_pickup_datetime", "tpep_dropoff_datetime"))


TIME_PARTS_SQL = TRIPS_CTE + """
SELECT service, tpep_pickup_datetime, tpep_dropoff_datetime,
       CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
       strftime(tpep_pickup_datetime, '%H:%M:%S') AS pickup_time,
       CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS pickup_dow,
       dayname(tpep_pickup_datetime) AS pickup_day_name,
       CAST(hour(tpep_dropoff_datetime) AS INTEGER) AS dropoff_hour,
       strftime(tpep_dropoff_datetime, '%H:%M:%S') AS dropoff_time,
       CAST(isodow(tpep_dropoff_datetime) AS INTEGER) AS dropoff_dow,
       dayname(tpep_dropoff_datetime) AS dropoff_day_name
FROM trips
"""


def monthly_service_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips, revenue, tips and mean distance per service and pickup month."""
    t = trips(spark, root)
    return (t.select("service",
                     F.year("tpep_pickup_datetime").alias("pickup_year"),
                     F.month("tpep_pickup_datetime").alias("pickup_month"),
                     cents("Total_amount").alias("tc"), cents("Tip_amount").alias("pc"), "Trip_distance")
            .groupBy("service", "pickup_year", "pickup_month")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("tc").alias("total_cents"),
                 F.sum("pc").alias("tip_cents"), F.avg("Trip_distance").alias("avg_distance")))


MONTHLY_SERVICE_SUMMARY_SQL = TRIPS_CTE + """
SELECT service, CAST(year(tpep_pickup_datetime) AS INTEGER) AS pickup_year,
       CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
       COUNT(*) AS trips,
       CAST(SUM(CAST(ROUND(Total_amount * 100) AS BIGINT)) AS BIGINT) AS total_cents,
       CAST(SUM(CAST(ROUND(Tip_amount * 100) AS BIGINT)) AS BIGINT) AS tip_cents,
       AVG(Trip_distance) AS avg_distance
FROM trips GROUP BY 1, 2, 3
"""


def daily_trips_rolling(spark: SparkSession, root: str) -> DataFrame:
    """Trips per service and pickup date with the trailing seven-day mean.

    The window runs over the daily counts (one row per service and date),
    ranging over calendar days so dates without trips count as zero.
    """
    daily = (trips(spark, root)
             .select("service", wall_date("tpep_pickup_datetime").alias("pickup_date"))
             .groupBy("service", "pickup_date").agg(F.count(F.lit(1)).alias("trips")))
    w = (Window.partitionBy("service").orderBy(F.unix_date("pickup_date"))
         .rangeBetween(-6, 0))
    return daily.select("service", "pickup_date", "trips",
                        (F.sum("trips").over(w) / F.lit(7.0)).alias("avg_7d"))


DAILY_TRIPS_ROLLING_SQL = TRIPS_CTE + """
, daily AS (
    SELECT service, CAST(tpep_pickup_datetime AS DATE) AS pickup_date, COUNT(*) AS trips
    FROM trips GROUP BY 1, 2
)
SELECT a.service, a.pickup_date, a.trips,
       CAST(SUM(b.trips) AS DOUBLE) / 7.0 AS avg_7d
FROM daily a JOIN daily b
  ON a.service = b.service AND b.pickup_date BETWEEN a.pickup_date - 6 AND a.pickup_date
GROUP BY 1, 2, 3
"""


def running_monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per service and pickup date with the running month-to-date revenue."""
    daily = (trips(spark, root)
             .select("service", wall_date("tpep_pickup_datetime").alias("pickup_date"),
                     cents("Total_amount").alias("c"))
             .groupBy("service", "pickup_date").agg(F.sum("c").alias("day_cents")))
    w = (Window.partitionBy("service", F.year("pickup_date"), F.month("pickup_date"))
         .orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, 0))
    return daily.select("service", "pickup_date", "day_cents",
                        F.sum("day_cents").over(w).alias("month_to_date_cents"))


RUNNING_MONTHLY_REVENUE_SQL = TRIPS_CTE + """
, daily AS (
    SELECT service, CAST(tpep_pickup_datetime AS DATE) AS pickup_date,
           SUM(CAST(ROUND(Total_amount * 100) AS BIGINT)) AS day_cents
    FROM trips GROUP BY 1, 2
)
SELECT service, pickup_date, CAST(day_cents AS BIGINT) AS day_cents,
       CAST(SUM(day_cents) OVER (PARTITION BY service, year(pickup_date), month(pickup_date)
                                 ORDER BY pickup_date) AS BIGINT) AS month_to_date_cents
FROM daily
"""


def busiest_hours_per_weekday(spark: SparkSession, root: str) -> DataFrame:
    """The three pickup hours with most trips per service and weekday."""
    counts = (trips(spark, root)
              .select("service", dow_of("tpep_pickup_datetime").cast("int").alias("pickup_dow"),
                      hour_of("tpep_pickup_datetime").cast("int").alias("pickup_hour"))
              .groupBy("service", "pickup_dow", "pickup_hour").agg(F.count(F.lit(1)).alias("trips")))
    w = Window.partitionBy("service", "pickup_dow").orderBy(F.desc("trips"), F.asc("pickup_hour"))
    return (counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= 3)
            .select("service", "pickup_dow", F.col("rank").cast("int"), "pickup_hour", "trips"))


BUSIEST_HOURS_PER_WEEKDAY_SQL = TRIPS_CTE + """
, c AS (
    SELECT service, CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS pickup_dow,
           CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS trips
    FROM trips GROUP BY 1, 2, 3
), r AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY service, pickup_dow ORDER BY trips DESC, pickup_hour) AS rank
    FROM c
)
SELECT service, pickup_dow, CAST(rank AS INTEGER) AS rank, pickup_hour, trips FROM r WHERE rank <= 3
"""


def trip_duration_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Mean duration in minutes per service and pickup hour, for trips of up to 24 hours."""
    us = micros_between("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return (trips(spark, root)
            .select("service", hour_of("tpep_pickup_datetime").cast("int").alias("pickup_hour"),
                    us.alias("us"))
            .filter((F.col("us") > 0) & (F.col("us") <= _DAY_US))
            .groupBy("service", "pickup_hour")
            .agg(F.count(F.lit(1)).alias("trips"), (F.avg("us") / F.lit(60_000_000.0)).alias("avg_minutes")))


TRIP_DURATION_BY_HOUR_SQL = TRIPS_CTE + """
, d AS (
    SELECT service, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
           date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) AS us
    FROM trips
)
SELECT service, pickup_hour, COUNT(*) AS trips, AVG(us) / 60000000.0 AS avg_minutes
FROM d WHERE us > 0 AND us <= 86400000000 GROUP BY 1, 2
"""


def tip_rate_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Card tipping per service and pickup hour: share of tipped trips and tips over fares."""
    t = trips(spark, root).filter((F.col("Payment_type") == 1) & (F.col("Fare_amount") > 0))
    return (t.select("service", hour_of("tpep_pickup_datetime").cast("int").alias("pickup_hour"),
                     "Tip_amount", "Fare_amount")
            .groupBy("service", "pickup_hour")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.avg((F.col("Tip_amount") > 0).cast("double")).alias("tipped_share"),
                 (F.sum("Tip_amount") / F.sum("Fare_amount")).alias("tip_pct")))


TIP_RATE_BY_HOUR_SQL = TRIPS_CTE + """
SELECT service, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, COUNT(*) AS trips,
       AVG(CASE WHEN Tip_amount > 0 THEN 1.0 ELSE 0.0 END) AS tipped_share,
       SUM(Tip_amount) / SUM(Fare_amount) AS tip_pct
FROM trips WHERE Payment_type = 1 AND Fare_amount > 0 GROUP BY 1, 2
"""


def is_skipped_new_york_time(ts) -> F.Column:
    """Wall-clock times New York's spring-forward skips: 02:00-02:59:59 on the
    second Sunday of March, in any year since 2007."""
    t = F.col(ts) if isinstance(ts, str) else ts
    day = F.dayofmonth(t)
    return ((F.year(t) >= 2007) & (F.month(t) == 3) & (day >= 8) & (day <= 14)
            & (dow_of(t) == 7) & (F.hour(t) == 2))


def dst_gap_pickups(spark: SparkSession, root: str) -> DataFrame:
    """Pickups and drop-offs at wall-clock times that New York's clock change skips."""
    t = trips(spark, root)
    return (t.groupBy("service", "source_month")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(is_skipped_new_york_time("tpep_pickup_datetime")).alias("skipped_pickups"),
                 F.count_if(is_skipped_new_york_time("tpep_dropoff_datetime")).alias("skipped_dropoffs")))


DST_GAP_PICKUPS_SQL = TRIPS_CTE + """
SELECT service, source_month, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE year(tpep_pickup_datetime) >= 2007 AND month(tpep_pickup_datetime) = 3
                        AND day(tpep_pickup_datetime) BETWEEN 8 AND 14 AND isodow(tpep_pickup_datetime) = 7
                        AND hour(tpep_pickup_datetime) = 2) AS skipped_pickups,
       COUNT(*) FILTER (WHERE year(tpep_dropoff_datetime) >= 2007 AND month(tpep_dropoff_datetime) = 3
                        AND day(tpep_dropoff_datetime) BETWEEN 8 AND 14 AND isodow(tpep_dropoff_datetime) = 7
                        AND hour(tpep_dropoff_datetime) = 2) AS skipped_dropoffs
FROM trips GROUP BY 1, 2
"""


def overnight_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips ending on a later calendar date than they start, per service and source month."""
    t = trips(spark, root)
    return (t.groupBy("service", "source_month")
            .agg(F.count(F.lit(1)).alias("trips"),
                 F.count_if(wall_date("tpep_dropoff_datetime") > wall_date("tpep_pickup_datetime"))
                 .alias("overnight")))


OVERNIGHT_TRIPS_SQL = TRIPS_CTE + """
SELECT service, source_month, COUNT(*) AS trips,
       COUNT(*) FILTER (WHERE CAST(tpep_dropoff_datetime AS DATE) > CAST(tpep_pickup_datetime AS DATE)) AS overnight
FROM trips GROUP BY 1, 2
"""


def late_arriving_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips released in a month other than their pickup month."""
    t = trips(spark, root).select("service", "source_month",
                                  year_month("tpep_pickup_datetime").alias("pickup_month"))
    return (t.filter(~F.col("pickup_month").eqNullSafe(F.col("source_month")))
            .groupBy("service", "source_month", "pickup_month").agg(F.count(F.lit(1)).alias("trips")))


LATE_ARRIVING_TRIPS_SQL = TRIPS_CTE + """
SELECT service, source_month, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month, COUNT(*) AS trips
FROM trips WHERE strftime(tpep_pickup_datetime, '%Y-%m') IS DISTINCT FROM source_month
GROUP BY 1, 2, 3
"""


def _previous_month(ym: F.Column) -> F.Column:
    y = F.substring(ym, 1, 4).try_cast("int")
    m = F.substring(ym, 6, 2).try_cast("int")
    return F.when(ym.rlike(r"^[0-9]{4}-[0-9]{2}$"),
                  F.when(m == 1, F.format_string("%04d-12", y - 1))
                  .otherwise(F.format_string("%04d-%02d", y, m - 1)))


def month_over_month_growth(spark: SparkSession, root: str) -> DataFrame:
    """Trips per service and source month with the change from the calendar month before."""
    monthly = trips(spark, root).groupBy("service", "source_month").agg(F.count(F.lit(1)).alias("trips"))
    prev = monthly.select("service", F.col("source_month").alias("prev_month"),
                          F.col("trips").alias("prev_trips"))
    out = monthly.withColumn("prev_month", _previous_month(F.col("source_month")))
    return (out.join(prev, ["service", "prev_month"], "left")
            .select("service", "source_month", "trips", "prev_trips",
                    ((F.col("trips") - F.col("prev_trips")) / F.col("prev_trips")).alias("growth")))


MONTH_OVER_MONTH_GROWTH_SQL = TRIPS_CTE + """
, m AS (SELECT service, source_month, COUNT(*) AS trips FROM trips GROUP BY 1, 2)
SELECT a.service, a.source_month, a.trips, b.trips AS prev_trips,
       (a.trips - b.trips) / CAST(b.trips AS DOUBLE) AS growth
FROM m a LEFT JOIN m b ON a.service = b.service
 AND b.source_month = strftime(CAST(a.source_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m')
"""


def hourly_pickups(trips_df: DataFrame) -> DataFrame:
    """Pickups per service and wall-clock hour start."""
    return (trips_df.select("service", hour_start("tpep_pickup_datetime").alias("hour_start"))
            .groupBy("service", "hour_start").agg(F.count(F.lit(1)).alias("trips")))
