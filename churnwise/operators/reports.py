"""The churn, customer, revenue and dashboard reports over the account table
and the prediction log.

All reports are single aggregations (partial aggregation on the map side, one
small shuffle on the grouping key) or filters; none needs a window over
customer rows.  Joins against the prediction log either pre-aggregate the log
per account before the join (so a heavily rescored account collapses to a few
rows) or rely on adaptive skew-join splitting where every prediction row must
survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.measures import churned_count, is_churned, lost_revenue, percent, rounded_mean


def _rate_table(df: DataFrame, key: Column | str, name: str) -> DataFrame:
    key_col = F.col(key) if isinstance(key, str) else key
    out = (df.groupBy(key_col.alias(name))
             .agg(F.count(F.lit(1)).alias("total"), churned_count().alias("churned"))
             .withColumn("churn_rate_pct", percent(F.col("churned"), F.col("total"), 2)))
    return out.select(name, "total", "churned", "churn_rate_pct")


def churn_overall(accounts: DataFrame) -> DataFrame:
    """One row: accounts, churned accounts and the churn rate in percent."""
    return (accounts.agg(F.count(F.lit(1)).alias("total_customers"), churned_count().alias("churned"))
            .withColumn("churn_rate_pct", percent(F.col("churned"), F.col("total_customers"), 2)))


def churn_rate_by(accounts: DataFrame, column: str) -> DataFrame:
    """Churn count and rate per value of ``column`` (NULL is its own group),
    highest rate first, then the value ascending with NULL first."""
    return _rate_table(accounts, column, column).orderBy(
        F.col("churn_rate_pct").desc_nulls_last(), F.col(column).asc_nulls_first())


def tenure_group(tenure="tenure") -> Column:
    """Tenure groups of the SQL report: 0-12, 13-24, 25-48, everything else
    (NULL and negatives included) in the last group."""
    t = F.col(tenure) if isinstance(tenure, str) else tenure
    return (F.when(t.between(0, 12), F.lit("0-1 Year"))
            .when(t.between(13, 24), F.lit("1-2 Years"))
            .when(t.between(25, 48), F.lit("2-4 Years"))
            .otherwise(F.lit("4+ Years")))


def churn_by_tenure(accounts: DataFrame) -> DataFrame:
    return _rate_table(accounts, tenure_group(), "tenure_group").orderBy(
        F.col("churn_rate_pct").desc_nulls_last(), F.col("tenure_group").asc())


def churn_by_senior(accounts: DataFrame) -> DataFrame:
    return _rate_table(accounts, "senior_citizen", "senior_citizen")


def demographics(accounts: DataFrame) -> DataFrame:
    """Accounts, mean monthly charge (2 dp) and mean tenure (1 dp) per gender."""
    return (accounts.groupBy("gender")
            .agg(F.count(F.lit(1)).alias("total"),
                 rounded_mean("monthly_charges", 2).alias("avg_monthly_charges"),
                 rounded_mean("tenure", 1).alias("avg_tenure_months")))


def service_adoption(accounts: DataFrame) -> DataFrame:
    """Percent of all accounts with each service exactly 'Yes' (1 dp)."""
    total = F.count(F.lit(1))
    cols = {"phone_pct": "phone_service", "security_pct": "online_security",
            "tech_support_pct": "tech_support", "streaming_tv_pct": "streaming_tv"}
    return accounts.agg(*[percent(F.count_if(F.col(c) == "Yes"), total, 1).alias(name)
                          for name, c in cols.items()])


def high_value_customers(accounts: DataFrame, quantile: float = 0.8) -> DataFrame:
    """Accounts charged at or above the interpolated ``quantile`` of monthly
    charges (ties kept), highest charge first.

    The threshold is an uncorrelated scalar subquery, so the plan stays one
    lazy query; the exact percentile keeps one counter per distinct charge,
    which cents bound.
    """
    threshold = accounts.agg(
        F.percentile(F.col("monthly_charges").cast("double"), F.lit(quantile))).scalar()
    return (accounts.filter(F.col("monthly_charges").cast("double") >= threshold)
            .select("customer_id", "gender", "tenure", "monthly_charges", "total_charges",
                    "contract", "churn")
            .orderBy(F.col("monthly_charges").desc(), F.col("customer_id").asc()))


def no_addon_customers(accounts: DataFrame) -> DataFrame:
    """Accounts with security, support and backup all exactly 'No'."""
    cond = ((F.col("online_security") == "No") & (F.col("tech_support") == "No")
            & (F.col("online_backup") == "No"))
    return (accounts.filter(cond)
            .select("customer_id", "tenure", "monthly_charges", "contract", "churn")
            .orderBy(F.col("tenure").asc_nulls_last(), F.col("customer_id").asc()))


def revenue_lost(accounts: DataFrame) -> DataFrame:
    agg = accounts.agg(F.sum("monthly_charges").alias("_total"), lost_revenue().alias("_lost"))
    return agg.select(
        F.round("_total", 2).cast("decimal(18,2)").alias("total_monthly_revenue"),
        F.round("_lost", 2).cast("decimal(18,2)").alias("revenue_lost_to_churn"),
        percent(F.col("_lost"), F.col("_total"), 2).alias("revenue_loss_pct"))


def revenue_by_contract(accounts: DataFrame) -> DataFrame:
    return (accounts.groupBy("contract")
            .agg(F.sum("monthly_charges").cast("decimal(18,2)").alias("total_revenue"),
                 lost_revenue().cast("decimal(18,2)").alias("revenue_at_risk"),
                 churned_count().alias("churned_customers"))
            .orderBy(F.col("revenue_at_risk").desc_nulls_last(), F.col("contract").asc_nulls_first()))


def revenue_by_internet(accounts: DataFrame) -> DataFrame:
    return (accounts.groupBy("internet_service")
            .agg(lost_revenue().cast("decimal(18,2)").alias("revenue_at_risk"),
                 churned_count().alias("churned_count"))
            .orderBy(F.col("revenue_at_risk").desc_nulls_last(),
                     F.col("internet_service").asc_nulls_first()))


def churned_vs_retained(accounts: DataFrame) -> DataFrame:
    return (accounts.groupBy("churn")
            .agg(F.count(F.lit(1)).alias("customers"),
                 rounded_mean("monthly_charges", 2).alias("avg_monthly"),
                 rounded_mean("total_charges", 2).alias("avg_total"),
                 rounded_mean("tenure", 1).alias("avg_tenure")))


def observed_kpis(accounts: DataFrame) -> DataFrame:
    agg = accounts.agg(
        F.count(F.lit(1)).alias("total_customers"),
        churned_count().alias("total_churned"),
        F.sum("monthly_charges").alias("_revenue"),
        lost_revenue().alias("_lost"),
        rounded_mean("tenure", 1).alias("_tenure"))
    return agg.select(
        "total_customers", "total_churned",
        percent(F.col("total_churned"), F.col("total_customers"), 2).alias("churn_rate_pct"),
        F.col("_revenue").cast("decimal(18,2)").alias("total_monthly_revenue"),
        F.col("_lost").cast("decimal(18,2)").alias("revenue_at_risk"),
        F.col("_tenure").alias("avg_customer_tenure"))


def monthly_trend(accounts: DataFrame) -> DataFrame:
    """New and churned accounts per creation month (a creation cohort)."""
    return (accounts.groupBy(F.date_format("created_at", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("new_customers"), churned_count().alias("churned"))
            .orderBy(F.col("month").asc_nulls_last()))


def risk_distribution(predictions: DataFrame) -> DataFrame:
    """Prediction rows and 100 x mean probability per logged band."""
    return (predictions.groupBy("risk_level")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 rounded_mean("probability", 2, factor=100).alias("avg_churn_probability_pct"))
            .orderBy(F.col("avg_churn_probability_pct").desc_nulls_last(),
                     F.col("risk_level").asc_nulls_first()))


HIGH_RISK_LEVELS = ("High", "Very High", "Critical")


def high_risk_view(accounts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Every high-band prediction joined to its account.

    One output row per prediction, so the log side cannot be pre-aggregated;
    the band filter is pushed into the log scan and adaptive execution splits
    the partition of a heavily rescored account.
    """
    preds = predictions.filter(F.col("risk_level").isin(*HIGH_RISK_LEVELS))
    acc = accounts.select("customer_id", "gender", "tenure", "contract", "monthly_charges")
    joined = preds.join(acc, "customer_id", "inner")
    return (joined.select("prediction_id", "customer_id", "gender", "tenure", "contract",
                          "monthly_charges", "probability", "risk_level", "predicted_at")
            .orderBy(F.col("probability").desc_nulls_first(), F.col("prediction_id").asc()))


def revenue_risk_view(accounts: DataFrame, predictions: DataFrame) -> DataFrame:
    """Per logged band: joined prediction rows, summed charge, mean probability.

    The log is first reduced to one row per (account, band) holding the row
    count and probability sums, so the join carries at most a few rows per
    account however often it was scored; charges are then weighted by the
    row count, which equals summing them over the joined prediction rows.
    """
    per_account = (predictions.filter(F.col("customer_id").isNotNull())
                   .groupBy("customer_id", "risk_level")
                   .agg(F.count(F.lit(1)).alias("_rows"),
                        F.sum("probability").alias("_prob_sum"),
                        F.count("probability").alias("_prob_n")))
    acc = accounts.select("customer_id", "monthly_charges")
    joined = per_account.join(acc, "customer_id", "inner")
    out = (joined.groupBy("risk_level")
           .agg(F.sum("_rows").alias("customer_count"),
                F.sum(F.col("monthly_charges") * F.col("_rows")).alias("_charge"),
                F.sum("_prob_sum").alias("_ps"), F.sum("_prob_n").alias("_pn")))
    return (out.select(
                "risk_level", "customer_count",
                F.round("_charge", 2).cast("decimal(18,2)").alias("monthly_revenue_at_risk"),
                F.round(F.try_divide(F.col("_ps") * F.lit(100), F.col("_pn")), 2).cast("double")
                .alias("avg_churn_prob_pct"))
            .orderBy(F.col("monthly_revenue_at_risk").desc_nulls_first(),
                     F.col("risk_level").asc_nulls_first()))


def high_risk_view_latest(accounts: DataFrame, latest: DataFrame) -> DataFrame:
    """Accounts whose latest prediction is in a high band, each once."""
    return high_risk_view(accounts, latest)


def revenue_risk_view_latest(accounts: DataFrame, latest: DataFrame) -> DataFrame:
    """Per band of the latest predictions: accounts, summed charge, mean probability."""
    joined = latest.select("customer_id", "risk_level", "probability").join(
        accounts.select("customer_id", "monthly_charges"), "customer_id")
    return (joined.groupBy("risk_level")
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum("monthly_charges").cast("decimal(18,2)").alias("monthly_revenue_at_risk"),
                 rounded_mean("probability", 2, factor=100).alias("avg_churn_prob_pct"))
            .orderBy(F.col("monthly_revenue_at_risk").desc_nulls_first(), F.col("risk_level").asc_nulls_first()))


def latest_predictions(predictions: DataFrame) -> DataFrame:
    """Each account's most recent logged prediction and its number of log rows.

    Latest means greatest ``predicted_at``, then greatest ``prediction_id``.
    Implemented as a max over a struct whose leading fields are the ordering
    keys: an aggregate, so every map task first reduces its rows per account
    and a heavily rescored account never lands whole in one task.
    """
    latest = F.max(F.struct("predicted_at", "prediction_id", "prediction_label",
                            "probability", "risk_level"))
    agg = (predictions.filter(F.col("customer_id").isNotNull())
           .groupBy("customer_id")
           .agg(latest.alias("_last"), F.count(F.lit(1)).alias("predictions")))
    return agg.select("customer_id", "_last.prediction_id", "_last.prediction_label",
                      "_last.probability", "_last.risk_level", "_last.predicted_at",
                      "predictions")
