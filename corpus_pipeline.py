"""A training corpus from raw documents: quality rules, line dedup, near-duplicate
removal, mixing of sources, and packing into token sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import jobs, line_dedup, mixing, near_dup, packing, quality
from cabflow.session import work_dir


ROW_KEY = "row_key"
NOT_BLANK = r"[^\x20\x09-\x0D]"


def with_row_keys(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents' ids, texts and sources with a key for each row, since ids may be
    null or repeat, and the whole row in ``document``. They are written, so that every
    reader sees the same keys."""
    path = f"{work_dir(spark, 'keyed')}/rows"
    whole(docs, "doc_id", "text", "source").withColumn(ROW_KEY, F.monotonically_increasing_id()).write.parquet(path)
    return spark.read.parquet(path)


def whole(docs: DataFrame, *columns: str) -> DataFrame:
    """The columns that a stage needs, and the rest of the row in ``document``, where
    no result of the stage can replace it."""
    return docs.select(F.struct("*").dropFields("text").alias("document"), *columns)


def restored(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again, with the rows' text and its length."""
    changed = {"text": F.col("text"), "n_chars": F.coalesce(F.length("text"), F.lit(0)).cast("long")}
    return rows.select(*[changed.get(c, F.col("document").getField(c)).alias(c) for c in docs.columns])


def keep_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that the quality rules keep."""
    return restored(quality.judge_quality(whole(docs, "text", "lang")).where("kept"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without lines that an earlier one holds; those left without words go."""
    shorter = line_dedup.deduplicate_lines(whole(docs, "doc_id", "text"))
    return restored(shorter.where((F.col("n_dropped") == 0) | F.col("text").rlike(NOT_BLANK)), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id, null last."""
    rows = with_row_keys(spark, docs)
    groups = near_dup.near_duplicates(rows, id_col=ROW_KEY).select(ROW_KEY, "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", ROW_KEY)
    kept = (groups.join(rows.select(ROW_KEY, "doc_id"), ROW_KEY).groupBy("component_id").agg(F.min(order).alias("first"))
            .select(F.col("first").getField(ROW_KEY).alias(ROW_KEY)))
    return restored(rows.join(kept, ROW_KEY, "left_semi"), docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents, or parts of them, as often as the mix of sources takes them."""
    rows = with_row_keys(spark, docs)
    taken = mixing.mixed_documents(rows, mixing.mix_sources(rows, id_col=ROW_KEY, draw_by=("doc_id", "text")), id_col=ROW_KEY)
    return restored(taken, docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, or piece of one, with their place in the training sequences."""
    return packing.pack_documents(docs, jobs.rank_file(), keep_ids=True)


STAGES = [
    ("quality rules", keep_prose),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written to the
    shared checkpoint folder and read again by the next."""
    docs, out = jobs.table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
