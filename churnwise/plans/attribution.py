"""Explanations of the linear churn score per account and feature, against
the whole account table as background."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.functions.scorer import LinearScorer
from churnwise.operators import attribution as X
from churnwise.operators import sampling as S
from churnwise.sources import tables as T


def _contrib(spark: SparkSession, base_dir: str) -> DataFrame:
    scorer = LinearScorer.from_table(T.scorer_table(spark, base_dir))
    return X.contributions(T.accounts(spark, base_dir), scorer)


def background_sample(spark: SparkSession, base_dir: str, size: int = 200, seed: int = 42) -> DataFrame:
    """A seeded sample of exactly min(size, rows) accounts, all columns."""
    return S.seeded_sample(T.accounts(spark, base_dir), size, seed)


def feature_attributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-account, per-feature contributions to the linear churn score."""
    return X.feature_attributions(_contrib(spark, base_dir))


def attribution_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean absolute contribution of each feature, largest first."""
    return X.attribution_importance(_contrib(spark, base_dir))


def top_attributions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's probability, base value and ten largest contributions."""
    return X.top_attributions(_contrib(spark, base_dir))


def attribution_waterfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running total from the base value to each account's logit."""
    return X.attribution_waterfall(_contrib(spark, base_dir))


def attribution_dependence(spark: SparkSession, base_dir: str, feature: str | None = "numeric__tenure") -> DataFrame:
    """Feature value against contribution for one feature (None: all)."""
    return X.attribution_dependence(_contrib(spark, base_dir), feature)
