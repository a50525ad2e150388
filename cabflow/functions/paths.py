"""Parts of landing paths ``<Service>/<service>_tripdata_YYYY-MM[_NNNNN].csv``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_YEAR_MONTH = r"([0-9]{4})-([0-9]{2})"


def service_of(path: Column) -> Column:
    """First path segment, the landed service ('Yellow' or 'Green')."""
    return F.substring_index(path, "/", 1)


def file_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def source_year(path: Column) -> Column:
    """Year of the monthly release, from the YYYY-MM in the file name."""
    return F.regexp_extract(file_name(path), _YEAR_MONTH, 1).try_cast("int")


def source_month(path: Column) -> Column:
    """Month of the monthly release, from the YYYY-MM in the file name."""
    return F.regexp_extract(file_name(path), _YEAR_MONTH, 2).try_cast("int")
