"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept, as stored in a
table, and returns those it keeps with all their columns.  The last stage returns
the packing.  ``run`` applies them in order; a failed run leaves the tables of the
finished stages behind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from attention_curves.llm import decontaminate, packing, quality_outliers, simhash_dedup, substring_dedup, token_counts
from attention_curves.session import work_dir


def _without(docs: DataFrame, rejected: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Documents but for those that ``rejected`` returns of them.

    Rows without an id are told apart by their text: for the while, its hash stands
    in for the id, above all ids in use, so that of two copies the one with an id stays.
    """
    key = F.coalesce("doc_id", F.xxhash64("text").bitwiseOR(F.lit(1 << 62)).bitwiseAND(F.lit((1 << 63) - 1)))
    gone = rejected(docs.withColumn("doc_id", key)).select(F.col("doc_id").alias("gone")).distinct()
    return docs.join(gone, key == gone["gone"], "left_anti")


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules or are outliers of their language and source."""
    return _without(docs, lambda named: quality_outliers.judge_quality(named).filter("NOT kept"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, lambda named: simhash_dedup.near_duplicates(named).filter("doc_id != component_id"))


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 bytes or more that an earlier document has; drop documents of which nothing is left.

    Rows without an id stay as they are.
    """
    known = docs.filter("doc_id IS NOT NULL")
    cut = (substring_dedup.remove_repeats(known).filter("n_removed = 0 OR trim(kept) != ''")
           .select("doc_id", F.col("kept").alias("text"), F.length("kept").cast("long").alias("n_chars")))
    changed = [c for c in ("text", "n_chars") if c in docs.columns]
    return (known.drop(*changed).dropDuplicates(["doc_id"]).join(cut.select("doc_id", *changed), "doc_id").select(*docs.columns)
            .union(docs.filter("doc_id IS NULL")))


def benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, lambda named: decontaminate.contamination(named, benchmark))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return packing.pack(token_counts.count_tokens(docs))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark decontamination", benchmark_leaks),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents`` table and return the packing."""
    docs, root = spark.read.parquet(f"{sf_dir}/documents.parquet"), work_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{root}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
