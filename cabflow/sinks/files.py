"""CSV, Parquet and Avro writers.

Writes of partitioned datasets use dynamic partition overwrite, so a rerun
replaces only the months it writes and leaves every other month in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

# Spark's Avro data source class; it is what the short name "avro" resolves
# to when the Avro module is registered, and it works without that alias.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", shards: int | None = None) -> None:
    """CSV with one header line per output file."""
    if shards:
        df = df.repartition(shards)
    df.write.mode(mode).options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.options(**_CSV_OPTIONS).schema(schema).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] | list[str] = (),
                  mode: str = "overwrite") -> None:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.parquet(path)


def write_avro(df: DataFrame, path: str, avro_schema: str | None = None,
               partition_by: tuple[str, ...] | list[str] = (), mode: str = "overwrite") -> None:
    w = df.write.format(AVRO_FORMAT).mode(mode)
    if avro_schema:
        w = w.option("avroSchema", avro_schema)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.save(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(path)


def read_avro(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    r = spark.read.format(AVRO_FORMAT)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)


def read_if_exists(reader, *args, **kwargs) -> DataFrame | None:
    """Run a reader, returning None when the path does not exist yet."""
    try:
        df = reader(*args, **kwargs)
        _ = df.schema  # resolving the schema lists the path
        return df
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise
