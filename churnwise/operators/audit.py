"""Auditing the account and prediction tables against the schema's rules:
NULL and duplicate keys, orphan predictions and over-wide texts.

Duplicate and orphan checks aggregate per key first (map-side partial
aggregation), so a key repeated across a third of the table is reduced before
the shuffle and the orphan join only carries one child row per distinct key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import schema


def _rule(table: str, rule: str, violations) -> DataFrame:
    return violations.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                             F.col("violations").cast("bigint"))


def _null_key(df: DataFrame, key: str) -> DataFrame:
    return df.agg(F.count_if(F.col(key).isNull()).alias("violations"))


def _duplicate_key(df: DataFrame, key: str) -> DataFrame:
    per_key = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("violations"))


def _too_long(df: DataFrame) -> DataFrame:
    checks = [F.char_length(F.col(c)) > F.lit(w) for c, w in schema.COLUMN_WIDTHS.items() if c in df.columns]
    if not checks:
        return df.agg(F.lit(0).alias("violations"))
    any_long = reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in checks])
    return df.agg(F.count_if(any_long).alias("violations"))


def _orphans(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    per_key = child.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    # Keys are much smaller than the rows they stand for, so Spark would send those of millions of parents to
    # every task; and an anti join would move below the aggregate, where repeated keys are not reduced yet.
    known = parent.select(key, F.lit(True).alias("_known")).hint("merge")
    missing = per_key.join(known, key, "left").where(F.col("_known").isNull())
    return missing.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("violations"))


def constraint_audit(accounts: DataFrame, predictions: DataFrame, signups: DataFrame,
                     key: str = "customer_id") -> DataFrame:
    """One row per (table, rule) with at least one violation and its count."""
    parts = [
        _rule("account_db", "null_key", _null_key(accounts, key)),
        _rule("account_db", "duplicate_key", _duplicate_key(accounts, key)),
        _rule("account_db", "too_long", _too_long(accounts)),
        _rule("account_signups", "null_key", _null_key(signups, key)),
        _rule("account_signups", "duplicate_key", _duplicate_key(signups, key)),
        _rule("account_signups", "too_long", _too_long(signups)),
        _rule("score_log", "orphan", _orphans(predictions, accounts, key)),
        _rule("score_log", "too_long", _too_long(predictions)),
    ]
    return reduce(DataFrame.unionByName, parts).filter(F.col("violations") > 0)
