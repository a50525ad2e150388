"""Declared trip schemas.

The column lists are fixed by the publisher's data dictionaries for the two
services; nothing is inferred. Yellow has 16 columns, Green the same 16 plus
``Trip_type``. One list drives every format so Parquet, Avro and CSV outputs
hold comparable values.
"""

from __future__ import annotations

import json

from pyspark.sql import types as T

# Declared trip columns in publisher order, with their Spark SQL types.
YELLOW_COLUMNS: list[tuple[str, str]] = [
    ("VendorID", "int"),
    ("tpep_pickup_datetime", "timestamp_ntz"),
    ("tpep_dropoff_datetime", "timestamp_ntz"),
    ("Passenger_count", "int"),
    ("Trip_distance", "double"),
    ("PULocationID", "int"),
    ("DOLocationID", "int"),
    ("RateCodeID", "int"),
    ("Payment_type", "int"),
    ("Fare_amount", "double"),
    ("Extra", "double"),
    ("MTA_tax", "double"),
    ("Improvement_surcharge", "double"),
    ("Tip_amount", "double"),
    ("Tolls_amount", "double"),
    ("Total_amount", "double"),
]
GREEN_COLUMNS: list[tuple[str, str]] = YELLOW_COLUMNS + [("Trip_type", "int")]

# Every trip column that any service declares, in output order.
TRIP_COLUMNS: list[tuple[str, str]] = GREEN_COLUMNS
TRIP_COLUMN_NAMES: list[str] = [name for name, _ in TRIP_COLUMNS]
MEASURE_COLUMNS: list[str] = [name for name, kind in TRIP_COLUMNS if kind == "double"]

# Landed services, as they appear in the first segment of a landing path.
SERVICE_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "Yellow": YELLOW_COLUMNS,
    "Green": GREEN_COLUMNS,
}

# The row-oriented records drop Passenger_count; Green adds Trip_type.
YELLOW_RECORD: list[str] = [n for n, _ in YELLOW_COLUMNS if n != "Passenger_count"]
GREEN_RECORD: list[str] = YELLOW_RECORD + ["Trip_type"]
SERVICE_RECORD: dict[str, list[str]] = {"Yellow": YELLOW_RECORD, "Green": GREEN_RECORD}

PARTITION_COLUMNS: list[str] = ["source_year", "source_month"]

_SPARK_TYPES = {
    "int": T.IntegerType(),
    "double": T.DoubleType(),
    "float": T.FloatType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "string": T.StringType(),
}

_AVRO_TYPES = {
    "int": "int",
    "double": "double",
    "float": "float",
    "timestamp_ntz": {"type": "long", "logicalType": "local-timestamp-micros"},
}


def service_columns(service: str) -> list[tuple[str, str]]:
    """Declared columns of a landed service ('Yellow' or 'Green')."""
    try:
        return SERVICE_COLUMNS[service]
    except KeyError:
        raise ValueError(f"unknown service {service!r}; expected one of {sorted(SERVICE_COLUMNS)}") from None


def struct_type(columns: list[tuple[str, str]], nullable: bool = True) -> T.StructType:
    """StructType for a list of (name, type) pairs."""
    return T.StructType([T.StructField(n, _SPARK_TYPES[k], nullable) for n, k in columns])


def trip_table_type() -> T.StructType:
    """Schema of a published trip dataset including its partition columns."""
    return struct_type(TRIP_COLUMNS + [("source_year", "int"), ("source_month", "int")])


def service_table_type(service: str, with_partitions: bool = True) -> T.StructType:
    cols = list(service_columns(service))
    if with_partitions:
        cols += [("source_year", "int"), ("source_month", "int")]
    return struct_type(cols)


def avro_record_schema(service: str) -> str:
    """Avro record schema (JSON text) for a service's row-oriented output.

    Every field is required; timestamps are wall-clock microseconds.
    """
    kinds = dict(service_columns(service))
    fields = [{"name": n, "type": _AVRO_TYPES[kinds[n]]} for n in SERVICE_RECORD[service]]
    record = {
        "type": "record",
        "name": f"{service}Trip",
        "namespace": "cabflow.trips",
        "fields": fields,
    }
    return json.dumps(record)


def avro_record_type(service: str) -> T.StructType:
    kinds = dict(service_columns(service))
    return struct_type([(n, kinds[n]) for n in SERVICE_RECORD[service]]
                       + [("source_year", "int"), ("source_month", "int")])
