"""Wall-clock time parts of ``timestamp_ntz`` columns.

Trip timestamps are local wall-clock readings with no zone. Every part here is
computed from the stored fields alone, so results do not move with
``spark.sql.session.timeZone`` (a zone-aware truncation would shift times in
New York's skipped spring hour).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day names, Monday first, matching day-of-week numbers 1..7.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def hour_of(ts: Column | str) -> Column:
    """Hour of day 0..23."""
    return F.hour(_c(ts))


def dow_of(ts: Column | str) -> Column:
    """Day of week, Monday 1 to Sunday 7."""
    return F.weekday(F.to_date(_c(ts))) + F.lit(1)


def day_name_of(ts: Column | str) -> Column:
    """English day name of the wall-clock date."""
    t = _c(ts)
    return F.when(t.isNotNull(), F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), dow_of(t)))


def time_of_day(ts: Column | str) -> Column:
    """Time of day as 'HH:mm:ss'."""
    t = _c(ts)
    return F.when(t.isNotNull(),
                  F.format_string("%02d:%02d:%02d", F.hour(t), F.minute(t), F.second(t)))


def wall_date(ts: Column | str) -> Column:
    """Calendar date of the wall-clock reading."""
    return F.to_date(_c(ts))


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its hour, as timestamp_ntz."""
    t = _c(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def week_ending(ts: Column | str) -> Column:
    """The Sunday on or after the wall-clock date (weeks run Monday..Sunday)."""
    d = F.to_date(_c(ts))
    return F.date_add(d, F.lit(6) - F.weekday(d))


def year_month(ts: Column | str) -> Column:
    """'YYYY-MM' of the wall-clock reading."""
    t = _c(ts)
    return F.when(t.isNotNull(), F.format_string("%04d-%02d", F.year(t), F.month(t)))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Microseconds from start to end, by plain wall-clock arithmetic.

    ``timestamp_diff`` would read both in the session's time zone and lose or gain an
    hour where clocks change. The number is exact within 285 years.
    """
    seconds = (_c(end) - _c(start)).cast("interval second").cast("decimal(18,6)").cast("double")
    return F.round(seconds * 1_000_000).cast("bigint")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Minutes from start to end, fractions kept."""
    return micros_between(start, end) / F.lit(60_000_000.0)


def with_hour(df, ts_col: str, prefix: str):
    """Add ``<prefix>_hour`` and ``<prefix>_time`` for a timestamp column."""
    return df.withColumn(f"{prefix}_hour", hour_of(ts_col)).withColumn(f"{prefix}_time", time_of_day(ts_col))


def with_day_of_week(df, ts_col: str, prefix: str):
    """Add ``<prefix>_dow`` (Monday 1) and ``<prefix>_day_name``."""
    return df.withColumn(f"{prefix}_dow", dow_of(ts_col)).withColumn(f"{prefix}_day_name", day_name_of(ts_col))
