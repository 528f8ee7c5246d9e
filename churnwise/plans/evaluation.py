"""Evaluation of logged churn predictions against observed labels: each
labelled account's latest logged probability is the score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import metrics as M
from churnwise.operators import reports as R
from churnwise.sources import tables as T


def _pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.labelled_pairs(T.accounts(spark, base_dir), R.latest_predictions(T.score_log(spark, base_dir)))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts of logged predictions against observed labels."""
    return M.confusion_matrix(_pairs(spark, base_dir))


def binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of logged predictions."""
    return M.binary_metrics(_pairs(spark, base_dir))


def agreement_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matthews correlation and Cohen's kappa of logged predictions."""
    return M.agreement_metrics(_pairs(spark, base_dir))


def log_loss(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean log loss of logged probabilities."""
    return M.log_loss(_pairs(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with summary rows."""
    return M.classification_report(_pairs(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points of logged probabilities at every distinct score."""
    return M.roc_curve(_pairs(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Area under the ROC curve of logged probabilities."""
    return M.roc_auc(_pairs(spark, base_dir))


def pr_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Precision and recall of logged probabilities at every distinct score."""
    return M.pr_curve(_pairs(spark, base_dir))


def calibration_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean logged probability against observed churn rate in ten bins."""
    return M.calibration_curve(_pairs(spark, base_dir))
