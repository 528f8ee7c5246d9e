"""Exact duplicate removal with salted combining, in DataFrame operations only.

Copies are combined in three steps, each comparing whole texts: inside every
task before anything is shuffled, then per digest and salt, then over the salt
winners.  A text with millions of copies therefore reaches the last step as at
most ``salts`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALTS = 32


def mark_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          salts: int = SALTS) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest id stays.  A null text counts as
    empty.  Rows that repeat both id and text are marked alike; a row without
    an id is counted in ``group_size`` and never kept, and ``keep_id`` is null
    where no copy has an id.  Other input columns are ignored.
    """
    rows = docs.select(
        F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("text_sha256", F.sha2("text", 256))
    salted = (
        rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)))
        .groupBy("text_sha256", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"))
    )
    groups = (
        salted.groupBy("text_sha256", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("copies").alias("group_size"))
        .drop("text")
    )
    return rows.drop("text").join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size",
        F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256")
