"""Reading the project's Parquet tables from a base folder.

Every job takes the folder as an argument; nothing here names a location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ACCOUNT_RAW = "account_raw"
ACCOUNT_DB = "account_db"
ACCOUNT_SIGNUPS = "account_signups"
SCORE_LOG = "score_log"
SCORE_REQUESTS = "score_requests"
SCENARIO_OVERRIDES = "scenario_overrides"
LINEAR_SCORER = "linear_scorer"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ACCOUNT_DB)


def raw_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ACCOUNT_RAW)


def score_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SCORE_LOG)


def signups(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, ACCOUNT_SIGNUPS)


def scorer_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, LINEAR_SCORER)


def scenarios(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SCENARIO_OVERRIDES)
