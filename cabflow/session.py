"""Session helpers: building a session and naming shared work folders."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bound below which a dimension is shipped to every task instead of
# shuffling the large side of a join.
BROADCAST_ROW_LIMIT = 2_000_000
SCAN_PARTITIONS = "spark.cabflow.scanPartitions"


def build_session(app: str = "cabflow", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A SparkSession with adaptive execution on and the UI off.

    On a cluster leave ``master`` unset and pass cluster settings in ``conf``;
    ``shuffle_partitions`` should then be sized so a shuffle partition holds
    roughly 128-256 MB (adaptive execution coalesces small ones).
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that write need a shared folder")
    return base.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/cabflow/{name}-{uuid.uuid4().hex[:12]}"


def bounded_broadcast(df: DataFrame, bound_rows: int, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when its proven row bound fits, else leave the join to
    the planner (sort-merge, or adaptive broadcast once runtime sizes are known)."""
    return F.broadcast(df) if bound_rows <= limit else df


def dealt(df: DataFrame) -> DataFrame:
    """``df`` dealt evenly into as many partitions as the session's setting
    ``spark.cabflow.scanPartitions`` names; unchanged, without a shuffle, if unset.

    Set it for landed files in a few large row groups, which Spark can't split.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df
