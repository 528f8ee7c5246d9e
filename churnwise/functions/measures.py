"""Shared aggregate expressions and banding rules of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnwise import schema


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_churned(churn_col="churn") -> Column:
    """Observed churn: the label is exactly 'Yes' (NULL is not churned)."""
    return _col(churn_col) == F.lit("Yes")


def churned_count(churn_col="churn") -> Column:
    return F.count_if(is_churned(churn_col))


def lost_revenue(charge_col="monthly_charges", churn_col="churn") -> Column:
    """Monthly charges of churned rows; 0 when there are none."""
    summed = F.sum(F.when(is_churned(churn_col), _col(charge_col)))
    return F.coalesce(summed, F.lit(0).cast("decimal(18,2)"))


def percent(numerator: Column, denominator: Column, digits: int) -> Column:
    """round(100 * num / den, digits), half-up on the exact decimal quotient;
    NULL on a zero or NULL denominator."""
    num = numerator.cast("decimal(20,2)") * F.lit(100)
    return F.round(F.try_divide(num, denominator.cast("decimal(20,2)")), digits).cast("double")


def rounded_mean(column, digits: int, factor: int = 1) -> Column:
    """round(factor * mean, digits), half-up and once: the quotient keeps at
    least 14 decimals, where the average of a decimal is already rounded."""
    total = F.sum(_col(column).cast("decimal(12,4)")) * F.lit(factor)
    return F.round(F.try_divide(total, F.count(_col(column)).cast("decimal(18,0)")), digits).cast("double")


def round_half_up(c: Column, digits: int) -> Column:
    return F.round(c, digits).cast("double")


def risk_band(prob, top_label: str = schema.TOP_BAND) -> Column:
    """Probability band: >=0.8 top, >=0.6 High, >=0.4 Medium, >=0.2 Low, else
    Very Low; a NULL probability falls through to Very Low."""
    p = _col(prob)
    expr = None
    for edge, label in schema.BAND_EDGES:
        label = top_label if label is None else label
        expr = F.when(p >= F.lit(edge), F.lit(label)) if expr is None else expr.when(p >= F.lit(edge), F.lit(label))
    return expr.otherwise(F.lit(schema.LOWEST_BAND))


def prediction_label(prob) -> Column:
    p = _col(prob)
    return F.when(p >= F.lit(schema.CHURN_THRESHOLD), F.lit(schema.CHURN_LIKELY)).otherwise(
        F.lit(schema.CHURN_UNLIKELY))


def predicted_class(prob) -> Column:
    p = _col(prob)
    return F.when(p >= F.lit(schema.CHURN_THRESHOLD), F.lit(1)).otherwise(F.lit(0)).cast("int")
