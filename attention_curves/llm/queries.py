"""The corpus operators applied to a folder of tables, with the settings used in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from attention_curves.llm import (decontaminate, fill_in_middle, html_text, language_id, license_templates, packing, quality_outliers, simhash_dedup,
                                  stream_packing, substring_dedup, token_counts, token_files)
from attention_curves.session import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def license_wording(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_templates.scan_licenses(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def token_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in every document, and whether they fit 4096."""
    return token_counts.count_tokens(_table(spark, folder, "documents"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Quality statistics of every document and whether to keep it."""
    return quality_outliers.judge_quality(_table(spark, folder, "documents")).drop("distance")


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = language_id.train(docs.filter(~held_out))
    return language_id.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What goes from every document because an earlier one has it already."""
    return substring_dedup.remove_repeats(_table(spark, folder, "documents"), with_text=False)


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Documents packed into training sequences by their token counts."""
    return packing.pack(token_counts.count_tokens(_table(spark, folder, "documents")))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum, as read back from the stored token files."""
    path = work_dir(spark, "token-files")
    token_files.write_tokens(_table(spark, folder, "documents"), path)
    return token_files.read_tokens(spark, path, with_ids=False)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return (simhash_dedup.near_duplicates(_table(spark, folder, "documents"))
            .select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id"))


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text, by checksum, and the text restored from it."""
    made = fill_in_middle.rearrange(_table(spark, folder, "documents"))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(fill_in_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def packed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return stream_packing.pack_documents(_table(spark, folder, "documents"), with_ids=False)
