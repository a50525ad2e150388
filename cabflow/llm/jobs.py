"""Corpus jobs over the tables in a folder, each as ``<tables_dir>/<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import work_dir
from cabflow.llm import line_dedup, mixing, near_dup, packing, passages, periodic, pii, quality, url_trust, vectors, warc, whitening


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def rank_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of each document before and after dropping those that earlier documents hold."""
    kept = line_dedup.deduplicate_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics and the keep-or-drop verdict of each document."""
    judged = quality.judge_quality(table(spark, tables_dir, "documents").select("doc_id", "text", "lang"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "class_distance", "word_distance")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document, or piece of one, in training sequences of 2,048 tokens."""
    return packing.pack_documents(table(spark, tables_dir, "documents"), rank_file())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates by runs of four words."""
    return near_dup.near_duplicates(table(spark, tables_dir, "documents"), words=4)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a weighted mix of all sources takes from each document."""
    mix = mixing.mix_sources(table(spark, tables_dir, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", "taken", "source", "passes")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The personal data in each document, by kind and place."""
    found = pii.find_personal_data(table(spark, tables_dir, "documents").select("doc_id", "text")).drop("text")
    base = F.filter("spans", lambda s: s["kind"].isin(*pii.BASE_KINDS))
    counts = [pii.count_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in pii.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(pii.span_list(base), 256).alias("base_sha256"), pii.span_list(F.col("spans")).alias("spans"))


def judged_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on each web page, by rules and by the links between hosts."""
    judged = url_trust.judge_urls(table(spark, tables_dir, "pages"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web pages written as WARC archives in the shared folder and read back.

    A stretch of an archive that can't be read gives a row without a page, whose
    ``gap`` tells where it lies and what is wrong."""
    path = work_dir(spark, "archives")
    warc.write_archives(table(spark, tables_dir, "pages"), path)
    records = warc.read_archives(spark, path)
    gap = F.when(F.col("kind") == "gap", F.format_string("%s, %d bytes from %d: %s", "path", "length", "offset", "reason"))
    page = F.regexp_extract("record_id", "^page:([0-9]+)$", 1).cast("long")
    return records.select(page.alias("page_id"), F.col("payload_length").alias("payload_bytes"), "payload_digest", "record_type",
                          F.regexp_extract("refers_to", "^page:([0-9]+)$", 1).cast("long").alias("refers_to"), gap.alias("gap"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links and group of near duplicates by cosine."""
    return vectors.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document before and after dropping passages that earlier documents hold."""
    kept = passages.drop_repeated_passages(table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def longest_periodic_runs(docs: DataFrame) -> DataFrame:
    """Each document's longest periodic run, with checksums of all its runs and of
    the text without their repeats."""
    found = periodic.collapse_repeats(docs.select("doc_id", "text"))
    order = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter")))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    longest = F.when(F.size("runs") > 0, F.array_max(order))
    rows = found.select("doc_id", "text", F.size("runs").cast("long").alias("n_runs"), F.array_join(listed, "").alias("listed"), longest.alias("longest"))
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return rows.select("doc_id", "n_runs", (-F.col("longest.before")).alias("start"), length.alias("length"), period.alias("period"),
                       F.floor(1000 * length / period).alias("exponent_milli"),
                       F.sha2("listed", 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def whitened_components(vectors: DataFrame) -> DataFrame:
    """One row for each embedding and component of the whitened coordinates."""
    white = whitening.whiten_vectors(vectors)
    rows = white.select("vec_id", "n", F.col("deviation").cast("long").alias("deviation"), "explained", "identity_error", F.posexplode("whitened").alias("place", "white"))
    return rows.select("vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", F.col("white").alias("whitened"),
                       F.get("explained", F.col("place")).alias("explained"), "identity_error")
