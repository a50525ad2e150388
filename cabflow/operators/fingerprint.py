"""Comparing copies of a trip table by fingerprints instead of by rows.

A fingerprint sums two 64-bit hashes over all rows of a month, so it depends on
neither the order of the rows nor their files, and tasks add up their own part.
Rows are only compared in months whose fingerprints differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.schemas import PARTITION_COLUMNS, TRIP_COLUMN_NAMES
from cabflow.session import bounded_broadcast

MONTH_KEYS = ["service", *PARTITION_COLUMNS]
NO_ROWS = "0:0:0"


def fingerprint(columns: list[str]) -> Column:
    """Aggregate: the number of rows and two sums of row hashes. Nulls count as values."""
    nulls = F.concat(*[F.when(F.col(c).isNull(), F.lit("1")).otherwise(F.lit("0")) for c in columns])
    sums = [F.sum(F.xxhash64(F.lit(seed), nulls, *columns).cast("decimal(20,0)")) for seed in (1, 2)]
    return F.concat_ws(":", F.count("*"), *[F.coalesce(s, F.lit(0)).cast("string") for s in sums])


def month_fingerprints(trips: DataFrame, columns: list[str] = TRIP_COLUMN_NAMES) -> DataFrame:
    """``trips`` (rows) and ``fingerprint`` of every service month."""
    return trips.groupBy(*MONTH_KEYS).agg(F.count("*").alias("trips"), fingerprint(columns).alias("fingerprint"))


def compare_copies(current: DataFrame, other: DataFrame, columns: list[str] = TRIP_COLUMN_NAMES,
                   current_prints: DataFrame | None = None, other_prints: DataFrame | None = None) -> DataFrame:
    """Every service month of two copies with both copies' ``*_trips`` and
    ``*_fingerprint``, and the rows ``missing`` from the other copy or ``unexpected``
    in it, repeats counted and null equal to null.

    Fingerprints that are stored with a copy can be given, so that equal months
    aren't read at all.
    """
    def named(prints: DataFrame, name: str) -> DataFrame:
        return prints.withColumnsRenamed({"trips": f"{name}_trips", "fingerprint": f"{name}_fingerprint"})
    months = (named(current_prints or month_fingerprints(current, columns), "current")
              .join(named(other_prints or month_fingerprints(other, columns), "other"), MONTH_KEYS, "full")
              .fillna(0, ["current_trips", "other_trips"]).fillna(NO_ROWS, ["current_fingerprint", "other_fingerprint"])).checkpoint()
    unequal = months.where("current_fingerprint != other_fingerprint").select(*MONTH_KEYS)
    number = unequal.count()
    if not number:
        return months.withColumns({"missing": F.lit(0).cast("long"), "unexpected": F.lit(0).cast("long")})
    sides = [side.join(bounded_broadcast(unequal, number), MONTH_KEYS, "left_semi").select(*MONTH_KEYS, *columns, F.lit(sign).alias("sign"))
             for side, sign in ((current, 1), (other, -1))]
    surplus = sides[0].unionByName(sides[1]).groupBy(*MONTH_KEYS, *columns).agg(F.sum("sign").alias("surplus"))
    found = surplus.groupBy(*MONTH_KEYS).agg(F.sum(F.greatest("surplus", F.lit(0))).alias("missing"), F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("unexpected"))
    return months.join(found, MONTH_KEYS, "left").fillna(0, ["missing", "unexpected"])
