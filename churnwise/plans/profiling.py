"""Profiling queries over the raw export and the account table, the schema
audit, and the derived account features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import audit as A
from churnwise.operators import features as FE
from churnwise.operators import profiling as P
from churnwise.session import job_output_dir
from churnwise.sources import tables as T
from churnwise.sources.files import write_json_record


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULL count and share of every raw-export column, most missing first."""
    return P.null_profile(T.raw_accounts(spark, base_dir))


def row_null_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw-export rows missing more than one value."""
    return P.row_null_count(T.raw_accounts(spark, base_dir))


def distinct_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct value of every raw text column with its row count."""
    return P.distinct_values(T.raw_accounts(spark, base_dir))


def class_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per churn label, most common first."""
    return P.class_balance(T.accounts(spark, base_dir))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and quartiles of the numeric columns."""
    return P.describe_numeric(T.accounts(spark, base_dir))


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of tenure and charges, overall and per churn label."""
    return P.box_stats(T.accounts(spark, base_dir))


def histogram(spark: SparkSession, base_dir: str, column: str = "tenure", bins: int = 30) -> DataFrame:
    """Equal-width bin counts of one numeric account column."""
    return P.histogram(T.accounts(spark, base_dir), column, bins)


def kernel_density(spark: SparkSession, base_dir: str, column: str = "monthly_charges",
                   points: int = 200) -> DataFrame:
    """Gaussian kernel density of one numeric account column on an even grid."""
    return P.kernel_density(T.accounts(spark, base_dir), column, points)


def label_crosstab(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of churned and retained accounts within each categorical value."""
    return P.label_crosstab(T.accounts(spark, base_dir))


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric account columns."""
    return P.correlation_matrix(T.accounts(spark, base_dir))


def constraint_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key, reference and width violations of the account and prediction tables."""
    return A.constraint_audit(T.accounts(spark, base_dir), T.score_log(spark, base_dir),
                              T.signups(spark, base_dir))


def engineered_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tenure bucket, charge per tenure month and subscribed-service count."""
    return FE.engineered_features(T.accounts(spark, base_dir))


def label_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer codes of the Yes/No-style columns, long form."""
    return FE.label_encode(T.accounts(spark, base_dir))


def dataset_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, column names, types and NULL counts of the raw export."""
    return P.dataset_summary(T.raw_accounts(spark, base_dir))


def negative_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative values per numeric account column (reported, not removed)."""
    return P.negative_audit(T.accounts(spark, base_dir),
                            ["senior_citizen", "tenure", "monthly_charges", "total_charges"])


def one_hot_drop_first(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full-rank indicators of gender, internet service, contract and payment
    method; their ordered names are written as a record."""
    encoded, names = FE.one_hot_drop_first(T.accounts(spark, base_dir))
    write_json_record(spark, {"feature_names": names}, f"{job_output_dir(spark, 'one_hot_drop_first')}/feature_names")
    return encoded
