"""Percentages and means are rounded once; late requests are scored like others.

The accounts and requests below are made up for the tests.
"""

from pyspark.sql import functions as F

from churnwise.operators import reports
from churnwise.streaming.requests import deduplicated


def test_rates_are_rounded_once(spark):
    accounts = spark.range(20_001).select(F.when(F.col("id") == 0, "Yes").otherwise("No").alias("churn"))
    assert reports.churn_overall(accounts).first().churn_rate_pct == 0.0


def test_means_are_rounded_once(spark):
    accounts = spark.range(100_000).select(
        F.lit("Female").alias("gender"), (F.col("id") < 4_996).cast("int").alias("tenure"),
        F.lit(1).cast("decimal(8,2)").alias("monthly_charges"))
    assert reports.demographics(accounts).first().avg_tenure_months == 0.0


def test_a_request_is_kept_once_however_late(spark):
    rows = [(1, "2025-01-01 12:00:00"), (2, "2025-01-01 08:00:00"), (1, "2025-01-01 12:00:00")]
    frame = spark.createDataFrame(rows, "request_id long, received_at string")
    assert sorted(r.request_id for r in deduplicated(frame).collect()) == [1, 2]
