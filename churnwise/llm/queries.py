"""Queries over whole tables: each reads its tables from a folder and applies one operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.bpe import encode_documents
from churnwise.llm.decontamination import find_contamination
from churnwise.llm.exact_dedup import mark_exact_duplicates
from churnwise.llm.html_text import extract_main_text
from churnwise.llm.language import fit_languages, identify_languages
from churnwise.llm.line_dedup import remove_repeated_lines
from churnwise.llm.packing import pack_documents
from churnwise.llm.quality import QualityNetwork, fit_quality, score_quality
from churnwise.llm.source_divergence import compare_sources
from churnwise.llm.substring_dedup import remove_repeated_runs
from churnwise.sources.tables import read_table


def id_fold(folds: int):
    """A row's fold by its id alone, the same in every run."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def repeated_line_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that an earlier document or line already had."""
    return remove_repeated_lines(read_table(spark, base_dir, "documents"))


def token_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document."""
    return encode_documents(read_table(spark, base_dir, "documents"))


def repeated_run_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without word runs that occur more than once."""
    return remove_repeated_runs(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", "kept_sha256")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(read_table(spark, base_dir, "pages"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items."""
    return find_contamination(
        read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark")).drop("items")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four id folds."""
    docs = read_table(spark, base_dir, "documents")
    held_out = id_fold(4) == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The row that stays for every document, copies pointing to the same one."""
    return mark_exact_duplicates(read_table(spark, base_dir, "documents"))


def trained_quality_network(spark: SparkSession, base_dir: str) -> QualityNetwork:
    """Quality network learned from the labels of two of three id folds."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text").where(id_fold(3) != 1)
    return fit_quality(docs.join(read_table(spark, base_dir, "labels").select("doc_id", "quality"), "doc_id"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document."""
    scored = score_quality(read_table(spark, base_dir, "documents"), trained_quality_network(spark, base_dir))
    return scored.select("doc_id", (id_fold(3) == 1).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences."""
    return pack_documents(read_table(spark, base_dir, "documents")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "cost")


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that set each apart."""
    return compare_sources(read_table(spark, base_dir, "documents"))
