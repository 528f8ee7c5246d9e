"""Retention actions: ordered rules over an account's band, probability and
attributes, evaluated as one array expression per row (no UDF), and the
per-action counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.measures import risk_band
from churnwise.functions.text import strip_ws

CALL = "Customer Success Call"
DISCOUNT = "Offer Discount"
UPGRADE = "Upgrade Contract"
LOYALTY = "Loyalty Program"
TECH = "Free Tech Support"
PREMIUM = "Premium Upgrade"

HIGH_BANDS = ("Critical", "Very High", "High")
UPGRADE_BANDS = ("Very High", "High")


def _t(c: str) -> Column:
    return strip_ws(F.col(c))


def default_rules(band: Column) -> list[tuple[Column, tuple[str, ...]]]:
    """The retention rules in priority order.  Rule 2 deliberately leaves out
    the Critical band; rule 6 can never add a new action after rule 1."""
    tenure = F.col("tenure")
    charge = F.col("monthly_charges")
    return [
        (band.isin(*HIGH_BANDS), (CALL, DISCOUNT)),
        (band.isin(*UPGRADE_BANDS) & (_t("contract") == "Month-to-month"), (UPGRADE,)),
        (tenure < 12, (LOYALTY,)),
        (charge >= 70, (DISCOUNT,)),
        ((_t("internet_service") == "Fiber optic") & (_t("tech_support") == "No"), (TECH,)),
        ((_t("tech_support") == "No") & band.isin(*HIGH_BANDS), (CALL,)),
        ((_t("streaming_tv") == "Yes") | (_t("streaming_movies") == "Yes"), (PREMIUM,)),
        ((_t("paperless_billing") == "Yes") & (_t("payment_method") == "Electronic check"), (CALL,)),
        (_t("contract").isin("Month-to-month", "One year") & (tenure >= 24), (UPGRADE,)),
    ]


def action_list(band: Column, rules=None) -> Column:
    """Ordered distinct actions; a rule whose condition is NULL fires nothing;
    with nothing fired the list is the fallback loyalty action."""
    rules = rules if rules is not None else default_rules(band)
    empty = F.array().cast("array<string>")
    fired = F.flatten(F.array(*[
        F.when(cond, F.array(*[F.lit(a) for a in acts])).otherwise(empty) for cond, acts in rules]))
    distinct = F.array_distinct(fired)
    return F.when(F.size(distinct) == 0, F.array(F.lit(LOYALTY))).otherwise(distinct)


def logged_band() -> Column:
    """The logged band when non-empty, else the band from the probability,
    else Unknown."""
    stored = strip_ws(F.col("risk_level"))
    from_prob = F.when(F.col("probability").isNotNull(), risk_band("probability"))
    return F.coalesce(F.when(stored != "", stored), from_prob, F.lit("Unknown"))


def recommend_actions(accounts: DataFrame, latest: DataFrame) -> DataFrame:
    """Actions for every account from its latest logged prediction."""
    preds = latest.select("customer_id", "probability", "risk_level")
    joined = accounts.join(preds, "customer_id", "inner")
    with_band = joined.withColumn("band", logged_band())
    return with_band.select("customer_id", "band",
                            F.array_join(action_list(F.col("band")), "; ").alias("recommendations"))


def recommend_for_scored(scored: DataFrame) -> DataFrame:
    """Actions for freshly scored accounts (band column ``risk_level``)."""
    band = F.col("risk_level")
    return scored.select("customer_id", "probability", "risk_level",
                         F.array_join(action_list(band), "; ").alias("recommendations"))


def action_summary(recommended: DataFrame) -> DataFrame:
    """How many accounts receive each action, most frequent first."""
    actions = F.explode(F.split(F.col("recommendations"), "; "))
    return (recommended.select(actions.alias("recommendation"))
            .groupBy("recommendation").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.col("count").desc(), F.col("recommendation").asc()))

