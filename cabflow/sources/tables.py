"""Typed trip, zone and weather tables, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.schemas import TRIP_COLUMN_NAMES
from cabflow.session import bounded_broadcast


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def yellow_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "yellow_trips")


def green_trips(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "green_trips")


def stack_services(yellow: DataFrame, green: DataFrame) -> DataFrame:
    """Yellow and Green trips in one table with a ``service`` column.

    Columns bind by name; Yellow gets a null ``Trip_type``. Nothing else is
    removed or changed.
    """
    y = yellow.withColumn("service", F.lit("yellow"))
    if "Trip_type" not in yellow.columns:
        y = y.withColumn("Trip_type", F.lit(None).cast("int"))
    g = green.withColumn("service", F.lit("green"))
    cols = ["service"] + TRIP_COLUMN_NAMES + ["source_month"]
    return y.select(*cols).unionByName(g.select(*cols))


def trips(spark: SparkSession, root: str) -> DataFrame:
    """Every Yellow and Green trip row, repeats kept, with ``service``."""
    return stack_services(yellow_trips(spark, root), green_trips(spark, root))


def taxi_zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "taxi_zones")


def zones_for_join(spark: SparkSession, root: str) -> DataFrame:
    """The zone lookup, broadcast when its size is within the broadcast bound."""
    zones = taxi_zones(spark, root)
    return bounded_broadcast(zones, zones.count())


def weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_hourly")
