"""File sources and sinks: CSV exports with a header, JSON records, Parquet
stages between jobs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from churnwise import schema


def read_raw_csv(spark: SparkSession, path: str) -> DataFrame:
    """A customer export with a header, every value kept as text; a missing
    file is an error.  The export row number, when present, stays a column."""
    return (spark.read.option("header", True).option("inferSchema", False)
            .option("mode", "PERMISSIVE").csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with a header and no index column."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_json_record(spark: SparkSession, record: dict, path: str) -> None:
    """Write one record (a KPI, metric or parameter dict) as a JSON file."""
    line = json.dumps(record, sort_keys=True, default=str)
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_json_record(spark: SparkSession, path: str) -> dict:
    """Read a record written by ``write_json_record``; a missing one is empty."""
    try:
        rows = spark.read.text(path).collect()
    except Exception:
        return {}
    return json.loads(rows[0][0]) if rows else {}


def account_schema() -> T.StructType:
    return T.StructType.fromDDL(schema.ACCOUNT_DDL)
