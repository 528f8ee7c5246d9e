"""How long accounts stay: survival curves per contract and the revenue that
retained accounts can still be expected to bring.

An account that has not churned yet is a censored observation: it counts as at
risk up to its tenure and says nothing about later months.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# The longest tenure that the retention plans look ahead to, in months.
HORIZON = 72


def tenure_survival(accounts: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate per contract and tenure month with an account.

    Accounts without a Yes/No label or with a missing or negative tenure are
    left out; a NULL contract is a group of its own. The accounts are reduced
    to one row per contract and month before any window runs.
    """
    months = (accounts.filter(F.col("churn").isin("Yes", "No") & (F.col("tenure") >= 0))
              .groupBy("contract", "tenure")
              .agg(F.count(F.lit(1)).alias("ended"), F.count_if(F.col("churn") == "Yes").alias("churned")))
    by_month = Window.partitionBy("contract").orderBy("tenure")
    later = Window.partitionBy("contract").orderBy("tenure").rowsBetween(0, Window.unboundedFollowing)
    at_risk = months.withColumn("at_risk", F.sum("ended").over(later))
    kept = F.lit(1.0) - F.col("churned") / F.col("at_risk")
    return at_risk.select("contract", "tenure", "at_risk", "churned",
                          F.product(kept).over(by_month).alias("survival"))


def expected_months(curves: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Per contract and tenure from 0 to ``horizon``: the months that an
    account of that tenure is still expected to stay before the horizon.
    Months without a row in ``curves`` keep the last earlier survival."""
    contracts = curves.select("contract").distinct()
    grid = contracts.select("contract", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("tenure"))
    known = curves.select(F.col("contract").alias("_contract"), F.col("tenure").alias("_tenure"), "survival")
    joined = grid.join(known, F.col("contract").eqNullSafe(F.col("_contract"))
                       & (F.col("tenure") == F.col("_tenure")), "left")
    so_far = Window.partitionBy("contract").orderBy("tenure")
    after = so_far.rowsBetween(1, Window.unboundedFollowing)
    filled = joined.select("contract", "tenure", F.coalesce(
        F.last("survival", ignorenulls=True).over(so_far), F.lit(1.0)).alias("survival"))
    ahead = F.coalesce(F.sum("survival").over(after), F.lit(0.0))
    return filled.select("contract", "tenure", F.coalesce(F.try_divide(ahead, F.col("survival")), F.lit(0.0))
                         .alias("expected_months"))


def remaining_value(accounts: DataFrame, curves: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Expected remaining months and revenue of every retained account.

    From the horizon on nothing more is expected. The month table holds
    ``horizon`` + 1 rows per contract; adaptive execution broadcasts it when
    its measured size allows and splits a hot contract otherwise.
    """
    ahead = expected_months(curves, horizon).select(
        F.col("contract").alias("_contract"), F.col("tenure").alias("_tenure"), "expected_months")
    kept = accounts.filter((F.col("churn") == "No") & (F.col("tenure") >= 0))
    joined = kept.join(ahead, F.col("contract").eqNullSafe(F.col("_contract"))
                       & (F.col("tenure") == F.col("_tenure")), "left")
    months = F.coalesce(F.col("expected_months"), F.lit(0.0))
    return joined.select("customer_id", "contract", "tenure", months.alias("expected_months"),
                         (F.col("monthly_charges").cast("double") * months).alias("remaining_value"))
