"""Cleaning jobs: the raw export to a typed, labelled account table, and the
small preprocessing steps around it."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import cleaning as C
from churnwise.operators import sampling as S
from churnwise.session import job_output_dir
from churnwise.sources import tables as T
from churnwise.sources.files import write_json_record


def clean_raw_accounts(spark: SparkSession, raw: DataFrame, out_dir: str) -> tuple[DataFrame, dict]:
    """Clean ``raw``, write the cleaned table under ``out_dir/cleaned`` and the
    cleaning counts under ``out_dir/cleaning_report``; fail on a present label
    that is neither yes nor no.  Returns the written table and the report."""
    result = C.clean_accounts(raw)
    # Every report count and the cleaned table read the typed rows; keep them
    # so the duplicate-removal shuffle and the median run once.
    result.labelled_before_drop.persist()
    result.validate()
    result.cleaned.write.mode("overwrite").parquet(f"{out_dir}/cleaned")
    cleaned = spark.read.parquet(f"{out_dir}/cleaned")
    report = {
        "duplicates_removed": result.duplicates_removed(raw),
        "negative_values": result.negative_counts(),
        "missing_label_rows": result.missing_label_rows(),
        "rows_written": cleaned.count(),
    }
    write_json_record(spark, report, f"{out_dir}/cleaning_report")
    result.labelled_before_drop.unpersist()
    return cleaned, report


def cleaned_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run the cleaning job into a fresh output folder and return the table."""
    out = job_output_dir(spark, "raw_account_cleaning")
    cleaned, _ = clean_raw_accounts(spark, T.raw_accounts(spark, base_dir), out)
    return cleaned


def raw_account_cleaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw customer export cleaned into the typed, labelled account table."""
    return cleaned_accounts(spark, base_dir)


def filter_labelled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned rows whose churn flag (as text) parses as a number, as int."""
    cleaned = cleaned_accounts(spark, base_dir)
    as_text = cleaned.select("customer_id", F.col("churn_flag").cast("string").alias("churn_flag"))
    return C.filter_labelled(as_text).select("customer_id", "churn_flag")


def fill_constant(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing service values filled with No."""
    return C.fill_constant(T.accounts(spark, base_dir)).select("customer_id", *C.FILL_NO_COLUMNS)


def random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unstratified seeded 80/20 split of the cleaned accounts."""
    cleaned = cleaned_accounts(spark, base_dir)
    return S.random_split(cleaned).select("customer_id", "churn_flag", "split")


def report_json(report: dict) -> str:
    return json.dumps(report, sort_keys=True)
