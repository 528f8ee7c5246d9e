"""Retention planning over the account table and the prediction log: survival
and remaining value, risk over time, campaign reach, offers and recalibrated
probabilities. Jobs that others build on also write their result."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from churnwise.functions.scorer import LinearScorer
from churnwise.operators import campaigns as C
from churnwise.operators import hazards as HZ
from churnwise.operators import hotspots as HS
from churnwise.operators import revenue as V
from churnwise.operators import risk_history as H
from churnwise.operators import survival as SV
from churnwise.operators.reports import latest_predictions
from churnwise.session import job_output_dir, scratch_dir
from churnwise.sources import tables as T


def _written(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    rows.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def tenure_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of accounts that survive each month of tenure, per contract."""
    return SV.tenure_survival(T.accounts(spark, base_dir))


def remaining_customer_value(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue each retained account can still be expected to bring; the
    survival curves used are written beside it."""
    out = job_output_dir(spark, "remaining_customer_value")
    curves = _written(spark, tenure_survival(spark, base_dir), f"{out}/survival")
    return SV.remaining_value(T.accounts(spark, base_dir), curves)


def risk_escalations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every time an account newly enters the top risk band."""
    return H.risk_escalations(T.accounts(spark, base_dir), T.score_log(spark, base_dir))


def revenue_risk_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churn risk and expected monthly revenue loss, month by month."""
    return H.revenue_risk_trend(T.accounts(spark, base_dir), T.score_log(spark, base_dir))


def churn_capture_by_decile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Churners that a campaign reaches per tenth of accounts, riskiest first."""
    latest = latest_predictions(T.score_log(spark, base_dir))
    return C.churn_capture(spark, T.accounts(spark, base_dir), latest, scratch_dir(spark, "churn_capture"))


def retention_offer_selection(spark: SparkSession, base_dir: str) -> DataFrame:
    """The offer that keeps the most expected revenue per account, written as
    the offer list."""
    scorer = LinearScorer.from_table(T.scorer_table(spark, base_dir))
    offers = C.best_offers(T.accounts(spark, base_dir), T.scenarios(spark, base_dir), scorer)
    return _written(spark, offers, f"{job_output_dir(spark, 'retention_offer_selection')}/offers")


def probability_recalibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest probabilities corrected to match observed churn, with revenue at
    risk priced anew; the correction is written for later scores."""
    priced = V.priced_accounts(T.accounts(spark, base_dir), latest_predictions(T.score_log(spark, base_dir)))
    out = job_output_dir(spark, "probability_recalibration")
    return C.recalibrated(priced, _written(spark, C.fit_recalibration(priced), f"{out}/correction"))


def churn_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Combinations of up to three account attributes where churn concentrates."""
    return HS.churn_hotspots(T.accounts(spark, base_dir))


def churn_hazard_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much each account attribute speeds up (above 1) or delays churn."""
    encoded, names = HZ.encode_for_hazards(T.accounts(spark, base_dir))
    stored = _written(spark, encoded, scratch_dir(spark, "churn_hazards"))
    if stored.isEmpty():
        return spark.createDataFrame([], "feature string, hazard_ratio double")
    found = HZ.hazard_coefficients(stored, len(names))
    return spark.createDataFrame([(n, math.exp(b)) for n, b in zip(names, found)], "feature string, hazard_ratio double")
