"""Corpus preparation: from raw documents to token ids.

Each stage takes (spark, docs, folder with the tables) and works on everything
the stage before it kept.  Rows are told apart by ``row_key``, which the first
stage adds, since ids may be missing or repeated.  ``run`` writes each stage's result to the session's
shared checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.bpe import encode_documents
from churnwise.llm.decontamination import find_contamination
from churnwise.llm.line_dedup import remove_repeated_lines
from churnwise.llm.near_dedup import find_near_duplicates
from churnwise.llm.quality import score_quality
from churnwise.llm.queries import trained_quality_network
from churnwise.session import scratch_dir
from churnwise.sources.tables import read_table

# Words in a line that is common by chance.
SHORT_LINE = 10


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a stored ``row_key``, unique and in the order of their ids."""
    if "row_key" in docs.columns:
        return docs
    folder = scratch_dir(docs.sparkSession, "row_keys")
    ordered = docs.orderBy("doc_id", F.xxhash64("text"))
    ordered.withColumn("row_key", F.monotonically_increasing_id()).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def drop_low_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    docs = with_row_keys(docs)
    accepted = score_quality(docs, trained_quality_network(spark, base_dir), id_col="row_key").where("predicted = 1")
    return docs.join(accepted.selectExpr("doc_id as row_key"), "row_key", "left_semi")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without repeated lines; a document that only had such lines goes.

    One made only of short lines stays whole: each of them is common, but
    together they can say something new.
    """
    docs = with_row_keys(docs)
    cleaned = remove_repeated_lines(docs, id_col="row_key").selectExpr("doc_id as row_key", "n_removed", "text as rest")
    short = F.forall(F.split("text", "\n"), lambda line: F.size(F.split(F.trim(line), r"\s+")) <= SHORT_LINE)
    text = F.when(F.col("rest").rlike(r"\S") | ~short, F.col("rest")).otherwise(F.col("text"))
    return (
        docs.join(cleaned, "row_key").withColumn("text", text).where(r"n_removed = 0 or text rlike '\\S'")
        .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
    )


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    docs = with_row_keys(docs)
    kept = find_near_duplicates(docs, id_col="row_key").where("kept")
    return docs.join(kept.selectExpr("doc_id as row_key"), "row_key", "left_semi")


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that do not repeat the benchmark."""
    docs = with_row_keys(docs)
    found = find_contamination(docs, read_table(spark, base_dir, "benchmark"), id_col="row_key").where("contaminated")
    return docs.join(found.selectExpr("doc_id as row_key"), "row_key", "left_anti")


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of each document, with digests of the ids and of the decoded text."""
    return encode_documents(docs, with_ids=True)


STAGES = [
    ("quality", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, base_dir, "documents")
    folder = scratch_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
