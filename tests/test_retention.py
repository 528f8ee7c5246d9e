"""Retention planning: results without reference SQL, against brute force."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from churnwise import schema
from churnwise.operators import features as FE
from churnwise.operators.hotspots import churn_hotspots
from churnwise.operators.reports import latest_predictions
from churnwise.operators.risk_history import revenue_risk_trend, risk_escalations
from churnwise.operators.survival import remaining_value, tenure_survival
from churnwise.plans import retention
from churnwise.sources import tables as T


def priced_rows(spark, rows):
    return spark.createDataFrame(
        [(f"c{i}", Decimal(p), y, Decimal("10.00"), 2) for i, (p, y) in enumerate(rows)],
        "customer_id string, probability decimal(5,4), actual_churn int, monthly_charges decimal(8,2), tenure int")


def test_recalibrated_probabilities_add_up_to_the_churners(spark, sf_tiny):
    labels = T.accounts(spark, sf_tiny).filter(F.col("churn").isin("Yes", "No")).select("customer_id", "churn")
    row = retention.probability_recalibration(spark, sf_tiny).join(labels, "customer_id").agg(
        F.sum("calibrated_probability"), F.count_if(F.col("churn") == "Yes")).first()
    assert row[0] == pytest.approx(row[1])


def test_escalations_look_back_over_days(spark):
    at = dt.datetime(2025, 1, 1, 12)
    day = dt.timedelta(days=1)
    log = [(1, "a", at, "0.9"), (2, "a", at, "0.9"), (3, "a", at + day, "0.85"), (4, "a", at + 2 * day, "0.1"),
           (5, "a", at + 2 * day, None), (6, "a", at + 9 * day, "0.8"), (7, "b", at, "0.9"), (8, None, at, "0.9")]
    predictions = spark.createDataFrame([(i, c, t, p and Decimal(p)) for i, c, t, p in log],
                                        "prediction_id long, customer_id string, predicted_at timestamp_ntz, "
                                        "probability decimal(5,4)")
    accounts = spark.createDataFrame([("a", Decimal("5.00"))], "customer_id string, monthly_charges decimal(8,2)")
    got = sorted((r["prediction_id"], r["previous_probability"]) for r in risk_escalations(accounts, predictions).collect())
    assert got == [(1, None), (6, Decimal("0.1000"))]
    assert risk_escalations(accounts, predictions.limit(0)).count() == 0


def test_minmax_range_of_zero_counts_as_one(spark):
    train = spark.createDataFrame([([2.0],), ([2.0],)], "features array<double>")
    lows, highs = FE.fit_minmax(train, "features", 1)
    test = spark.createDataFrame([([5.0],)], "features array<double>")
    assert FE.minmax_scale(test, "features", lows, highs).first()[0] == [3.0]


def test_one_hot_names_leave_out_the_first_category(spark):
    accounts = spark.createDataFrame(
        [("1", " Male ", None, "b", "x"), ("2", "Female", "DSL", None, "x"), ("3", None, "No", "a", "x")],
        "customer_id string, gender string, internet_service string, contract string, payment_method string")
    rows, names = FE.one_hot_drop_first(accounts)
    assert names == ["gender_Male", "gender_NULL", "internet_service_No", "contract_b", "contract_NULL"]
    assert {r[0]: r[1] for r in rows.collect()} == {
        "1": [1, 0, 1, 1, 0], "2": [0, 0, 0, 0, 1], "3": [0, 1, 1, 0, 0]}
