"""Report queries over the account table and the prediction log.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.operators import reports as R
from churnwise.sources import tables as T


def churn_overall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts, churned accounts and the churn rate in percent."""
    return R.churn_overall(T.accounts(spark, base_dir))


def churn_by_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn count and rate per contract type, highest rate first."""
    return R.churn_rate_by(T.accounts(spark, base_dir), "contract")


def churn_by_internet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn count and rate per internet service, highest rate first."""
    return R.churn_rate_by(T.accounts(spark, base_dir), "internet_service")


def churn_by_tenure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn count and rate per tenure group, highest rate first."""
    return R.churn_by_tenure(T.accounts(spark, base_dir))


def churn_by_senior(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn count and rate by senior-citizen flag."""
    return R.churn_by_senior(T.accounts(spark, base_dir))


def demographics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts, mean monthly charge and mean tenure per gender."""
    return R.demographics(T.accounts(spark, base_dir))


def service_adoption(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percent of accounts with phone, security, support and streaming TV."""
    return R.service_adoption(T.accounts(spark, base_dir))


def high_value_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts charged at or above the 80th percentile of monthly charge."""
    return R.high_value_customers(T.accounts(spark, base_dir))


def no_addon_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts without security, support or backup, shortest tenure first."""
    return R.no_addon_customers(T.accounts(spark, base_dir))


def revenue_lost(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total monthly revenue and the part lost to churned accounts."""
    return R.revenue_lost(T.accounts(spark, base_dir))


def revenue_by_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue, revenue lost to churn and churned accounts per contract."""
    return R.revenue_by_contract(T.accounts(spark, base_dir))


def revenue_by_internet(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue lost to churn and churned accounts per internet service."""
    return R.revenue_by_internet(T.accounts(spark, base_dir))


def churned_vs_retained(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean charges and tenure of churned against retained accounts."""
    return R.churned_vs_retained(T.accounts(spark, base_dir))


def observed_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """One executive KPI row computed from observed labels."""
    return R.observed_kpis(T.accounts(spark, base_dir))


def monthly_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """New and churned accounts per creation month."""
    return R.monthly_trend(T.accounts(spark, base_dir))


def risk_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prediction rows and mean probability per logged risk band."""
    return R.risk_distribution(T.score_log(spark, base_dir))


def high_risk_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """High, Very High and Critical predictions joined to their accounts."""
    return R.high_risk_view(T.accounts(spark, base_dir), T.score_log(spark, base_dir))


def revenue_risk_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per logged band: prediction rows, summed charge and mean probability."""
    return R.revenue_risk_view(T.accounts(spark, base_dir), T.score_log(spark, base_dir))


def latest_prediction_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most recent logged prediction of every account, with its log count."""
    return R.latest_predictions(T.score_log(spark, base_dir))


def high_risk_view_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts whose latest prediction is High, Very High or Critical, each account once."""
    return R.high_risk_view_latest(T.accounts(spark, base_dir), latest_prediction_per_customer(spark, base_dir))


def revenue_risk_view_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per band of the latest predictions: accounts, summed charge and mean probability."""
    return R.revenue_risk_view_latest(T.accounts(spark, base_dir), latest_prediction_per_customer(spark, base_dir))
