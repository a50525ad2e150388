"""Data-quality and breakdown reports over the typed trip tables.

Repeats are kept everywhere except in ``dedupe_trips``, whose job is to fold
them. Whole-row comparisons group by every column, which treats null as
equal to null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabflow.functions.money import cents
from cabflow.functions.timeparts import minutes_between, year_month
from cabflow.plans.trip_sql import TRIPS_CTE
from cabflow.schemas import TRIP_COLUMN_NAMES
from cabflow.sources.tables import green_trips, trips

_ROW_KEY = ["service"] + TRIP_COLUMN_NAMES + ["source_month"]
_AMOUNTS = ["Fare_amount", "Extra", "MTA_tax", "Improvement_surcharge", "Tip_amount", "Tolls_amount"]
# Rows that one task folds: about 300 MB of memory for trip records.
FOLD_ROWS = 400_000


def stacked_services(spark: SparkSession, root: str) -> DataFrame:
    """Yellow and Green trips in one table with a service column."""
    return trips(spark, root)


STACKED_SERVICES_SQL = TRIPS_CTE + """
SELECT service, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, Passenger_count, Trip_distance,
       PULocationID, DOLocationID, RateCodeID, Payment_type, Fare_amount, Extra, MTA_tax,
       Improvement_surcharge, Tip_amount, Tolls_amount, Total_amount, Trip_type, source_month
FROM trips
"""


def fold_repeats(df: DataFrame, key: list[str], task_rows: int = FOLD_ROWS) -> DataFrame:
    """One row per distinct record with ``copies``, the number of equal rows.

    Almost every record is distinct, so a task's memory follows the rows that it
    folds. They are dealt into partitions of about ``task_rows`` rows, however many
    there are, and folded there; copies of one record meet in one task, where they
    take the memory of one row.
    """
    partitions = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // task_rows + 1)
    # Grouping treats 0.0 and -0.0 as equal, so fractions don't choose the partition.
    dealt_by = [c for c in key if not isinstance(df.schema[c].dataType, T.FractionalType)]
    return df.repartition(partitions, *dealt_by).groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))


def dedupe_trips(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct trip record of each service, with its copy count."""
    return fold_repeats(trips(spark, root), _ROW_KEY).select(*_ROW_KEY, "copies")


DEDUPE_TRIPS_SQL = TRIPS_CTE + """
SELECT service, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, Passenger_count, Trip_distance,
       PULocationID, DOLocationID, RateCodeID, Payment_type, Fare_amount, Extra, MTA_tax,
       Improvement_surcharge, Tip_amount, Tolls_amount, Total_amount, Trip_type, source_month,
       COUNT(*) AS copies
FROM trips
GROUP BY ALL
"""


def duplicate_trip_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct records and repeats per service and source month."""
    folded = fold_repeats(trips(spark, root), _ROW_KEY)
    return (folded.groupBy("service", "source_month")
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
            .withColumn("duplicate_rows", F.col("rows") - F.col("distinct_rows")))


DUPLICATE_TRIP_ROWS_SQL = TRIPS_CTE + """
, folded AS (
    SELECT service, source_month, COUNT(*) AS copies FROM trips GROUP BY ALL
)
SELECT service, source_month, CAST(SUM(copies) AS BIGINT) AS rows, COUNT(*) AS distinct_rows,
       CAST(SUM(copies) - COUNT(*) AS BIGINT) AS duplicate_rows
FROM (SELECT service, source_month, COUNT(*) AS copies FROM trips
      GROUP BY service, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, Passenger_count,
               Trip_distance, PULocationID, DOLocationID, RateCodeID, Payment_type, Fare_amount, Extra,
               MTA_tax, Improvement_surcharge, Tip_amount, Tolls_amount, Total_amount, Trip_type,
               source_month) f
GROUP BY 1, 2
"""


def amount_consistency_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose total differs from the sum of its parts, in whole cents."""
    t = trips(spark, root)
    parts = [cents(c) for c in _AMOUNTS]
    total = cents("Total_amount")
    checked = F.lit(True)
    for c in _AMOUNTS + ["Total_amount"]:
        checked = checked & F.col(c).isNotNull()
    diff = total - sum(parts[1:], parts[0])
    rows = t.select("service", "source_month", checked.alias("checked"), diff.alias("diff"))
    bad = F.col("checked") & (F.col("diff") != 0)
    return (rows.groupBy("service", "source_month")
            .agg(F.count_if("checked").alias("checked"),
                 F.count_if(bad).alias("mismatched"),
                 F.coalesce(F.sum(F.when(bad, F.abs("diff"))), F.lit(0).cast("bigint")).alias("mismatch_cents")))


AMOUNT_CONSISTENCY_CHECK_SQL = TRIPS_CTE + """
, d AS (
    SELECT service, source_month,
           (Fare_amount IS NOT NULL AND Extra IS NOT NULL AND MTA_tax IS NOT NULL
            AND Improvement_surcharge IS NOT NULL AND Tip_amount IS NOT NULL
            AND Tolls_amount IS NOT NULL AND Total_amount IS NOT NULL) AS checked,
           CAST(ROUND(Total_amount * 100) AS BIGINT)
           - (CAST(ROUND(Fare_amount * 100) AS BIGINT) + CAST(ROUND(Extra * 100) AS BIGINT)
              + CAST(ROUND(MTA_tax * 100) AS BIGINT) + CAST(ROUND(Improvement_surcharge * 100) AS BIGINT)
              + CAST(ROUND(Tip_amount * 100) AS BIGINT) + CAST(ROUND(Tolls_amount * 100) AS BIGINT)) AS diff
    FROM trips
)
SELECT service, source_month, COUNT(*) FILTER (WHERE checked) AS checked,
       COUNT(*) FILTER (WHERE checked AND diff <> 0) AS mismatched,
       CAST(COALESCE(SUM(abs(diff)) FILTER (WHERE checked AND diff <> 0), 0) AS BIGINT) AS mismatch_cents
FROM d GROUP BY 1, 2
"""


def data_quality_summary(spark: SparkSession, root: str) -> DataFrame:
    """Counts of suspicious records per service and source month, by kind."""
    t = trips(spark, root)
    return (t.groupBy("service", "source_month")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col("Total_amount") < 0).alias("negative_total"),
                 F.count_if(F.col("Trip_distance") == 0).alias("zero_distance"),
                 F.count_if(F.col("tpep_dropoff_datetime") <= F.col("tpep_pickup_datetime")).alias("nonpositive_duration"),
                 F.count_if(year_month("tpep_pickup_datetime") != F.col("source_month")).alias("outside_month"),
                 F.count_if((F.col("Payment_type") == 0) | F.col("Payment_type").isNull()).alias("unknown_payment"),
                 F.count_if(F.col("Passenger_count").isNull()).alias("null_passengers")))


DATA_QUALITY_SUMMARY_SQL = TRIPS_CTE + """
SELECT service, source_month, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE Total_amount < 0) AS negative_total,
       COUNT(*) FILTER (WHERE Trip_distance = 0) AS zero_distance,
       COUNT(*) FILTER (WHERE tpep_dropoff_datetime <= tpep_pickup_datetime) AS nonpositive_duration,
       COUNT(*) FILTER (WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> source_month) AS outside_month,
       COUNT(*) FILTER (WHERE Payment_type = 0 OR Payment_type IS NULL) AS unknown_payment,
       COUNT(*) FILTER (WHERE Passenger_count IS NULL) AS null_passengers
FROM trips GROUP BY 1, 2
"""


def speed_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose implied mean speed exceeds 100 miles per hour."""
    t = trips(spark, root).select(
        "service", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID",
        "Trip_distance", minutes_between("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("minutes"))
    t = t.filter(F.col("minutes") > 0).withColumn("mph", F.col("Trip_distance") / (F.col("minutes") / F.lit(60.0)))
    return t.filter(F.col("mph") > 100)


SPEED_OUTLIERS_SQL = TRIPS_CTE + """
, m AS (
    SELECT service, tpep_pickup_datetime, tpep_dropoff_datetime, PULocationID, DOLocationID, Trip_distance,
           date_diff('microsecond', tpep_pickup_datetime, tpep_dropoff_datetime) / 60000000.0 AS minutes
    FROM trips
)
SELECT *, Trip_distance / (minutes / 60.0) AS mph FROM m
WHERE minutes > 0 AND Trip_distance / (minutes / 60.0) > 100
"""


def _share_within(df: DataFrame, part: list[str], count_col: str = "trips") -> DataFrame:
    """Add ``share``: a group's count over its partition's total. Runs on
    aggregated rows, so each window partition is small."""
    return df.withColumn("share", F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*part)))


def passenger_count_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Trips and share per service and passenger count."""
    c = trips(spark, root).groupBy("service", "Passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    return _share_within(c, ["service"])


PASSENGER_COUNT_DISTRIBUTION_SQL = TRIPS_CTE + """
SELECT service, Passenger_count, COUNT(*) AS trips,
       COUNT(*) / CAST(SUM(COUNT(*)) OVER (PARTITION BY service) AS DOUBLE) AS share
FROM trips GROUP BY 1, 2
"""


def vendor_monthly_share(spark: SparkSession, root: str) -> DataFrame:
    """Each vendor's share of trips per service and source month."""
    c = (trips(spark, root).groupBy("service", "source_month", "VendorID")
         .agg(F.count(F.lit(1)).alias("trips")))
    return _share_within(c, ["service", "source_month"])


VENDOR_MONTHLY_SHARE_SQL = TRIPS_CTE + """
SELECT service, source_month, VendorID, COUNT(*) AS trips,
       COUNT(*) / CAST(SUM(COUNT(*)) OVER (PARTITION BY service, source_month) AS DOUBLE) AS share
FROM trips GROUP BY 1, 2, 3
"""


def rate_code_summary(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean fare and mean distance per service and rate code."""
    return (trips(spark, root).groupBy("service", "RateCodeID")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("Fare_amount").alias("avg_fare"),
                 F.avg("Trip_distance").alias("avg_distance")))


RATE_CODE_SUMMARY_SQL = TRIPS_CTE + """
SELECT service, RateCodeID, COUNT(*) AS trips, AVG(Fare_amount) AS avg_fare, AVG(Trip_distance) AS avg_distance
FROM trips GROUP BY 1, 2
"""


def revenue_by_payment_type(spark: SparkSession, root: str) -> DataFrame:
    """Trips, fares, tips and totals in cents per service and payment type."""
    t = trips(spark, root).select("service", "Payment_type", cents("Fare_amount").alias("f"),
                                  cents("Tip_amount").alias("p"), cents("Total_amount").alias("t"))
    return (t.groupBy("service", "Payment_type")
            .agg(F.count(F.lit(1)).alias("trips"), F.sum("f").alias("fare_cents"),
                 F.sum("p").alias("tip_cents"), F.sum("t").alias("total_cents")))


REVENUE_BY_PAYMENT_TYPE_SQL = TRIPS_CTE + """
SELECT service, Payment_type, COUNT(*) AS trips,
       CAST(SUM(CAST(ROUND(Fare_amount * 100) AS BIGINT)) AS BIGINT) AS fare_cents,
       CAST(SUM(CAST(ROUND(Tip_amount * 100) AS BIGINT)) AS BIGINT) AS tip_cents,
       CAST(SUM(CAST(ROUND(Total_amount * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM trips GROUP BY 1, 2
"""


def green_trip_type_split(spark: SparkSession, root: str) -> DataFrame:
    """Green street hails and dispatches per source month: trips and mean total."""
    return (green_trips(spark, root).groupBy("source_month", "Trip_type")
            .agg(F.count(F.lit(1)).alias("trips"), F.avg("Total_amount").alias("avg_total")))


GREEN_TRIP_TYPE_SPLIT_SQL = """
SELECT source_month, Trip_type, COUNT(*) AS trips, AVG(Total_amount) AS avg_total
FROM green_trips GROUP BY 1, 2
"""

