"""Keeping the published trips current, month by month.

Each run compares the files' versions with those that the last run published and
republishes only the service months in which a file is new or was corrected.
Under the output root, next to the published datasets:

    <root>/refreshed/run_at=<date>/    months that the run republished, with rows
    <root>/versions/run_at=<date>/     the version of each file after the run

The versions are written last and as one file, so a run that was interrupted has
none; repeated, it publishes its months again. A finished run changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.conform import conform, header_layouts
from cabflow.operators.fingerprint import MONTH_KEYS
from cabflow.operators.publish import publication_rows, replace_months
from cabflow.plans import landing_sql as S
from cabflow.session import bounded_broadcast, work_dir
from cabflow.sinks.files import read_if_exists, read_parquet, write_parquet
from cabflow.sources.landed import current_deliveries, delivery_status, file_deliveries, path_parts, trip_lines

VERSION_COLUMNS = "source_file string, delivery_id long, run_at string"
REPORT_COLUMNS = "service string, source_year int, source_month int, files_changed long, rows long, run_at string"
# Lines that one task parses and publishes: a second or two of work.
TASK_LINES = 50_000


def _dataset(spark: SparkSession, out: str, name: str, columns: str) -> DataFrame:
    schema = spark.createDataFrame([], columns).schema
    found = read_if_exists(read_parquet, spark, f"{out}/{name}", schema)
    return spark.createDataFrame([], schema) if found is None else found


def lines_by_month(lines: DataFrame, versions: DataFrame, month_lines: dict[tuple[str, int, int], int], task_lines: int = TASK_LINES) -> DataFrame:
    """The lines of the files in ``versions`` whose service month is in ``month_lines``.

    Landed lines lie file by file, so the tasks that read them hold very unequal
    shares of a month. Here each month is dealt evenly to tasks of its own, one for
    about ``task_lines`` of the lines that ``month_lines`` gives for it; each task
    then publishes one file in each format.
    """
    shares, first = [], 0
    for month, count in sorted(month_lines.items()):
        tasks = count // task_lines + 1
        shares.append((*month, first, tasks))
        first += tasks
    months = lines.sparkSession.createDataFrame(shares, "service string, source_year int, source_month int, first_task int, tasks int")
    chosen = versions.join(F.broadcast(months), MONTH_KEYS).select("delivery_id", "first_task", "tasks").dropDuplicates(["delivery_id"])
    task = F.col("first_task") + F.pmod(F.col("delivery_id") + F.col("line_no"), F.col("tasks"))
    return (lines.join(bounded_broadcast(chosen, versions.count()), "delivery_id")
            .repartitionById(first, task.cast("int")).select(*lines.columns))


def refresh(spark: SparkSession, root: str, out: str, run_at: dt.datetime, status: DataFrame | None = None) -> None:
    """Publish what landed or was corrected before ``run_at`` and since the last run.

    ``status`` are the download attempts with their completeness, if they are known.
    """
    stamp = run_at.isoformat()
    recorded = _dataset(spark, out, "versions", VERSION_COLUMNS)
    if recorded.where(F.col("run_at") == stamp).limit(1).count():
        return
    last = recorded.where(F.col("run_at") < stamp).agg(F.max("run_at")).first()[0]
    before = recorded.where(F.col("run_at") == F.lit(last)).select("source_file", F.col("delivery_id").alias("published"))
    status = delivery_status(file_deliveries(spark, root), trip_lines(spark, root)) if status is None else status
    landed = status.where(F.col("landed_at") < F.lit(run_at.isoformat(" ")).cast("timestamp_ntz"))
    versions = path_parts(current_deliveries(landed).select("source_file", "delivery_id", "lines")).checkpoint()
    files = versions.count()  # one row for each file in the download log
    changed = F.col("published").isNull() | (F.col("published") != F.col("delivery_id"))
    months = (versions.join(bounded_broadcast(before, files), "source_file", "left")
              .groupBy(*MONTH_KEYS).agg(F.count_if(changed).alias("files_changed"), F.sum("lines").alias("lines")).where("files_changed > 0")).collect()
    if months:
        lines = lines_by_month(trip_lines(spark, root), versions, {tuple(m)[:3]: m["lines"] for m in months})
        typed = publication_rows(path_parts(conform(lines, header_layouts(trip_lines(spark, root))).drop("service"))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            rows = replace_months(typed, out, {tuple(m)[:3] for m in months})
        finally:
            typed.unpersist()
        report = [(*tuple(m)[:3], m["files_changed"], rows.get(tuple(m)[:3], 0), stamp) for m in months]
        write_parquet(spark.createDataFrame(report, REPORT_COLUMNS).coalesce(1), f"{out}/refreshed", ("run_at",))
    write_parquet(versions.select("source_file", "delivery_id", F.lit(stamp).alias("run_at")).coalesce(1), f"{out}/versions", ("run_at",))


def refresh_published_months(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Refresh the published trips at the start of every month since the first
    complete download, as a schedule would; the months that each run republished."""
    out = out_root or work_dir(spark, "refresh_published_months")
    status = delivery_status(file_deliveries(spark, root), trip_lines(spark, root)).checkpoint()
    first, last = status.where("complete").agg(F.min("landed_at"), F.max("landed_at")).first()
    months = range(first.year * 12 + first.month, last.year * 12 + last.month + 1) if first else []
    for month in months:
        refresh(spark, root, out, dt.datetime(month // 12, month % 12 + 1, 1), status)
    return _dataset(spark, out, "refreshed", REPORT_COLUMNS).select(F.col("run_at").cast("timestamp_ntz").alias("run_at"), *MONTH_KEYS, "files_changed", "rows")


REFRESHED_MONTHS_SQL = ("WITH " + S.LINES_CTE + "," + S.STATUS_CTE + "," + S.typed_sql("lines") + """
, runs AS (
    SELECT unnest(generate_series(date_trunc('month', MIN(landed_at)) + INTERVAL 1 MONTH,
                                  date_trunc('month', MAX(landed_at)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS run_at
    FROM status WHERE complete
),
held AS (
    SELECT run_at, source_file, arg_max(delivery_id, (landed_at, delivery_id)) AS delivery_id
    FROM runs JOIN status ON complete AND landed_at < run_at GROUP BY 1, 2
),
changes AS (
    SELECT *, delivery_id IS DISTINCT FROM lag(delivery_id) OVER (PARTITION BY source_file ORDER BY run_at) AS changed FROM held
),
valid AS (SELECT delivery_id, COUNT(*) AS n FROM typed WHERE len(reasons) = 0 GROUP BY 1),
parts AS (SELECT DISTINCT source_file, service, source_year, source_month FROM lines)
SELECT CAST(run_at AS TIMESTAMP) AS run_at, service, source_year, source_month,
       COUNT(*) FILTER (WHERE changed) AS files_changed, CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows
FROM changes JOIN parts USING (source_file) LEFT JOIN valid USING (delivery_id)
GROUP BY 1, 2, 3, 4 HAVING COUNT(*) FILTER (WHERE changed) > 0
""")
