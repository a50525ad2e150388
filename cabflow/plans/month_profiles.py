"""Trips compared over months: profiles of any range of months from small stored
summaries, and how far each column's values shift from month to month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.functions.timeparts import minutes_between
from cabflow.session import work_dir
from cabflow.sinks.files import write_parquet
from cabflow.sources.tables import trips

# Sketch sizes: ranks are off by about 0.3 %, distinct counts by about 0.8 %.
QUANTILE_SIZE = 1_000
DISTINCT_SIZE = 14
SUMMARY_SCHEMA = "trips long, timed long, minutes binary, routes binary, service string, source_month string"

MEASURES = ["Trip_distance", "Fare_amount", "Extra", "MTA_tax", "Improvement_surcharge", "Tip_amount", "Tolls_amount", "Total_amount"]
CODES = ["VendorID", "Passenger_count", "PULocationID", "DOLocationID", "RateCodeID", "Payment_type", "Trip_type"]


def _minutes() -> Column:
    return minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime")


def store_month_summaries(rides: DataFrame, path: str) -> None:
    """Store one summary for each ``service`` and ``source_month`` of the trips.

    It holds the number of trips and mergeable sketches of their minutes (above 0, at
    most a day) and of their routes. Only the months among ``rides`` are replaced; the
    files of all others stay as they are. Trips without a source month are left out.
    """
    timed = F.when((_minutes() > 0) & (_minutes() <= 1440), _minutes())
    route = F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("none")) for c in ("PULocationID", "DOLocationID")])
    summaries = (rides.where("source_month is not null").select("service", "source_month", timed.alias("timed"), route.alias("route"))
                 .groupBy("service", "source_month")
                 .agg(F.count("*").alias("trips"), F.count("timed").alias("timed"),
                      F.kll_sketch_agg_double("timed", QUANTILE_SIZE).alias("minutes"), F.hll_sketch_agg("route", DISTINCT_SIZE).alias("routes")))
    write_parquet(summaries, path, partition_by=("service", "source_month"))


def range_profiles(summaries: DataFrame) -> DataFrame:
    """Trips, median and 90th percentile of their minutes, and distinct routes for
    every range of months, merged from the months' summaries."""
    first = summaries.select("service", F.col("source_month").alias("first_month"))
    so_far = Window.partitionBy("service", "first_month").orderBy("source_month")
    merged = first.join(summaries, "service").where("first_month <= source_month").select(
        "service", "first_month", F.col("source_month").alias("last_month"),
        F.sum("trips").over(so_far).alias("trips"), F.sum("timed").over(so_far).alias("timed"),
        F.kll_merge_agg_double("minutes", QUANTILE_SIZE).over(so_far).alias("minutes"), F.hll_union_agg("routes").over(so_far).alias("routes"))

    def quantile(share: float) -> Column:
        return F.when(F.col("timed") > 0, F.kll_sketch_get_quantile_double("minutes", F.lit(share)))
    return merged.select("service", "first_month", "last_month", "trips", quantile(0.5).alias("p50_minutes"), quantile(0.9).alias("p90_minutes"),
                         F.hll_sketch_estimate("routes").cast("double").alias("routes"))


def month_range_trip_profiles(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Store the months' summaries and answer every range of months from them."""
    path = path or work_dir(spark, "month-summaries")
    store_month_summaries(trips(spark, root), path)
    return range_profiles(spark.read.schema(SUMMARY_SCHEMA).parquet(path))


def value_drift(rides: DataFrame) -> DataFrame:
    """How far the values of each column shift from a service's previous month.

    For measures and the trip's minutes, ``shift`` is the largest difference between
    the shares of trips at or below any value; nulls are at or below none, NaN ranks
    highest. For codes it is half the summed differences of all values' shares, null
    being a value. It is 0 for equal shares and 1 for months without a common value.

    Trips are first counted by value. Running totals then go over whole numbers, and
    within each whole number over its own values, so no task holds a whole month.
    """
    columns = {c: F.col(c) for c in MEASURES + CODES} | {"minutes": _minutes()}
    values = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"), value.cast("double").alias("value")) for name, value in columns.items()]))
    dated = rides.where("source_month is not null")
    in_order = Window.partitionBy("service").orderBy("source_month")
    months = (dated.groupBy("service", "source_month").agg(F.count("*").alias("trips"))
              .select("service", "source_month", "trips", F.lag("trips").over(in_order).alias("trips_before"), F.lead("source_month").over(in_order).alias("following")))
    counts = (dated.select("service", "source_month", values.alias("v")).where("service = 'green' or v.column_name != 'Trip_type'")
              .groupBy("service", "source_month", "v.column_name", "v.value").agg(F.count("*").alias("n")))

    # Every count is that of a month's own trips, and of the trips before the next month.
    none = F.lit(0).cast("long")
    own = F.struct(F.when(F.col("trips_before").isNotNull(), F.col("source_month")).alias("month"), F.col("n").alias("now"), none.alias("before"))
    later = F.struct(F.col("following").alias("month"), none.alias("now"), F.col("n").alias("before"))
    group = ["service", "source_month", "column_name"]
    pairs = (counts.join(months, ["service", "source_month"]).select("service", "column_name", "value", F.explode(F.array(own, later)).alias("side"))
             .where("side.month is not null").select("service", F.col("side.month").alias("source_month"), "column_name", "value", "side.now", "side.before")
             .groupBy(*group, "value").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
             .join(months.select("service", "source_month", "trips", "trips_before"), ["service", "source_month"]))

    def difference(now: Column, before: Column) -> Column:
        return F.abs(now / F.col("trips") - before / F.col("trips_before"))
    codes = pairs.where(F.col("column_name").isin(CODES)).groupBy(*group).agg((F.sum(difference(F.col("now"), F.col("before"))) / 2).alias("shift"))

    finite = ~F.isnan("value") & (F.abs("value") < float("inf"))
    measures = pairs.where(~F.col("column_name").isin(CODES)).withColumn("whole", F.when(finite, F.floor("value").cast("double")).otherwise(F.col("value")))
    lower = Window.partitionBy(*group).orderBy("whole").rowsBetween(Window.unboundedPreceding, -1)
    opening = (measures.where("value is not null").groupBy(*group, "whole").agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
               .select(*group, "whole", *[F.coalesce(F.sum(c).over(lower), none).alias(f"{c}_lower") for c in ("now", "before")]))
    within = Window.partitionBy(*group, "whole").orderBy("value")
    reached = [F.col(f"{c}_lower") + F.sum(c).over(within) for c in ("now", "before")]
    largest = (measures.join(opening, [*group, "whole"]).select(*group, difference(*reached).alias("apart"))
               .groupBy(*group).agg(F.max("apart").alias("shift")))
    # A column that is null in both months has no value to differ at.
    every = measures.select(*group).distinct()
    return codes.unionByName(every.join(largest, group, "left").select(*group, F.coalesce("shift", F.lit(0.0)).alias("shift")))


def monthly_value_drift(spark: SparkSession, root: str) -> DataFrame:
    """The shift of every trip column from each month to the next, per service."""
    return value_drift(trips(spark, root))
