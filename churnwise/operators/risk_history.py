"""How predicted risk develops over time, read from the prediction log.

An account may be scored so often that it holds a large share of the log, so
nothing here puts all rows of one account into one group: rows are first
grouped by account and day or month, and only those groups are ordered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def risk_escalations(accounts: DataFrame, predictions: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every prediction with which an account enters the top risk band: at or
    above ``threshold`` while the preceding one is below it or absent.

    Predictions without a probability and unknown accounts are left out. The
    first prediction of a day finds its predecessor through a table with the
    last prediction of each account and day.
    """
    day = F.to_date("predicted_at").alias("day")
    log = predictions.filter(F.col("probability").isNotNull() & F.col("customer_id").isNotNull()) \
        .select("prediction_id", "customer_id", "predicted_at", "probability", day)
    in_day = Window.partitionBy("customer_id", "day").orderBy("predicted_at", "prediction_id")
    by_day = Window.partitionBy("customer_id").orderBy("day")
    day_before = (log.groupBy("customer_id", "day")
                  .agg(F.max(F.struct("predicted_at", "prediction_id", "probability")).alias("last"))
                  .select("customer_id", "day", F.lag("last.probability").over(by_day).alias("carried")))
    limit = F.lit(threshold)
    entered = (log.withColumn("within", F.lag("probability").over(in_day))
               .filter((F.col("probability") >= limit) & (F.col("within").isNull() | (F.col("within") < limit)))
               .join(day_before, ["customer_id", "day"])
               .withColumn("previous_probability", F.coalesce("within", "carried"))
               .filter(F.col("previous_probability").isNull() | (F.col("previous_probability") < limit)))
    return entered.join(accounts.select("customer_id", "monthly_charges"), "customer_id").select(
        "prediction_id", "customer_id", "predicted_at", "previous_probability", "probability", "monthly_charges")


def revenue_risk_trend(accounts: DataFrame, predictions: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Accounts, top-band accounts, mean probability and expected monthly loss
    for every calendar month, from each account's latest prediction by then.

    A prediction holds from its month until the account's next one. It is added
    in the first month and taken off in the month that replaces it, so the work
    follows the number of predictions, not accounts times months. Sums stay
    decimal, hence exact, until the last step.
    """
    month = F.trunc("predicted_at", "month")
    last = F.max(F.struct("predicted_at", "prediction_id", "probability"))
    monthly = (predictions.filter(F.col("customer_id").isNotNull())
               .groupBy("customer_id", month.alias("month")).agg(last.alias("last"))
               .select("customer_id", "month", F.col("last.probability").alias("probability")))
    following = F.lead("month").over(Window.partitionBy("customer_id").orderBy("month"))
    held = (monthly.withColumn("until", following).filter(F.col("probability").isNotNull())
            .join(accounts.select("customer_id", "monthly_charges"), "customer_id"))
    change = F.explode(F.array(F.struct(F.col("month").alias("month"), F.lit(1).alias("sign")),
                               F.struct(F.col("until").alias("month"), F.lit(-1).alias("sign"))))
    loss = F.col("monthly_charges") * F.col("probability")
    sign = F.col("change.sign")
    changes = (held.select("*", change.alias("change")).filter(F.col("change.month").isNotNull())
               .groupBy(F.col("change.month").alias("month"))
               .agg(F.sum(sign).alias("accounts"),
                    F.sum(F.when(F.col("probability") >= F.lit(threshold), sign)).alias("very_high"),
                    F.sum(F.when(loss.isNotNull(), sign)).alias("priced"),
                    F.sum(F.col("probability") * sign).alias("probability"),
                    F.sum(loss * sign).alias("loss")))
    span = predictions.agg(F.min(month).alias("first"), F.max(month).alias("last")).filter("first IS NOT NULL")
    calendar = span.select(F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    so_far = Window.orderBy("month")  # one row per calendar month
    totals = calendar.join(changes, "month", "left").select(
        "month", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c)
                   for c in ("accounts", "very_high", "priced", "probability", "loss")])
    return totals.select(
        F.date_format("month", "yyyy-MM").alias("month"), "accounts", "very_high",
        F.try_divide(F.col("probability").cast("double"), F.col("accounts")).alias("avg_probability"),
        F.when(F.col("priced") > 0, F.col("loss").cast("double")).alias("monthly_revenue_loss"))
