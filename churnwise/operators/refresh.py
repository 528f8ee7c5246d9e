"""Bringing the raw customer export and the account table together: which
accounts differ and where, and loading the cleaned export into the table."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise import schema
from churnwise.functions.text import PLAIN_DECIMAL, strip_ws
from churnwise.operators.accounts import ACCOUNT_VALUE_COLUMNS
from churnwise.operators.cleaning import MISSING_LABELS

YES_NO_COLUMNS = {"senior_citizen", "churn", *schema.FLAG_COLUMNS}


def _comparable(name: str, value: Column) -> Column:
    """One value of either side as text that is equal exactly if the values are:
    spelling, letter case, outer spaces and number format don't matter."""
    text = F.lower(strip_ws(value.cast("string")))
    if name in schema.NUMERIC_FEATURES:
        number = F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("decimal(38,18)"))
        return F.round(number, 2).cast("string")
    known = F.when(~text.isin(*MISSING_LABELS), text)
    if name in YES_NO_COLUMNS:
        return (F.when(known.isin("true", "1"), F.lit("yes"))
                .when(known.isin("false", "0", "no internet service", "no phone service"), F.lit("no"))
                .otherwise(known))
    return known


def reconcile_export(raw: DataFrame, accounts: DataFrame) -> DataFrame:
    """One row per account of either side: missing_in_export, missing_in_table,
    conflicting (its export rows differ from each other), changed (they differ
    from the table) or same, with the columns that differ.

    Export rows without an id are left out. Repeated rows are aggregated before
    the shuffle, so an id that holds much of the export is no hot group.
    """
    names = {snake: name for name, snake in schema.RAW_TO_SNAKE.items()}
    export_id = strip_ws("customerID")
    exported = raw.filter(export_id != "").select(
        export_id.alias("customer_id"), *[_comparable(c, F.col(names[c])).alias(c) for c in ACCOUNT_VALUE_COLUMNS])
    per_id = exported.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("export_rows"),
        *[F.struct(F.min(c).alias("low"), F.max(c).alias("high"), F.count(c).alias("known")).alias(f"export_{c}")
          for c in ACCOUNT_VALUE_COLUMNS])
    stored = accounts.select("customer_id", F.lit(True).alias("stored"),
                             *[_comparable(c, F.col(c)).alias(c) for c in ACCOUNT_VALUE_COLUMNS])
    both = per_id.join(stored, "customer_id", "full")

    def differing(test) -> Column:
        return F.array_compact(F.array(*[F.when(test(c), F.lit(c)) for c in sorted(ACCOUNT_VALUE_COLUMNS)]))

    conflicts = differing(lambda c: (F.col(f"export_{c}.low") != F.col(f"export_{c}.high"))
                          | ((F.col(f"export_{c}.known") > 0) & (F.col(f"export_{c}.known") < F.col("export_rows"))))
    changes = differing(lambda c: ~F.col(f"export_{c}.low").eqNullSafe(F.col(c)))
    status = (F.when(F.col("export_rows").isNull(), F.lit("missing_in_export"))
              .when(F.col("stored").isNull(), F.lit("missing_in_table"))
              .when(F.size("conflicts") > 0, F.lit("conflicting"))
              .when(F.size("changes") > 0, F.lit("changed")).otherwise(F.lit("same")))
    columns = (F.when(F.col("status") == "conflicting", F.col("conflicts"))
               .when(F.col("status") == "changed", F.col("changes")).otherwise(F.array().cast("array<string>")))
    return (both.withColumn("conflicts", conflicts).withColumn("changes", changes).withColumn("status", status)
            .select("customer_id", "status", F.coalesce("export_rows", F.lit(0)).cast("long").alias("export_rows"),
                    columns.alias("changed_columns")))


@dataclass
class Refresh:
    table: DataFrame
    set_aside: DataFrame


def _as_stored(cleaned: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cleaned rows in the account table's types, with the ``reason`` why a row
    doesn't fit. Charges are rounded half-up from their shortest decimal form."""
    values, unfit = [], []
    for c in ACCOUNT_VALUE_COLUMNS:
        value = F.col(c)
        if c == "churn":
            value = F.when(F.col("churn_flag") == 1, F.lit("Yes")).when(F.col("churn_flag") == 0, F.lit("No"))
        elif types[c].startswith("decimal"):
            value = F.round(F.col(c).cast("string").try_cast("decimal(38,16)"), 2).try_cast(types[c])
            unfit.append(F.when(F.col(c).isNotNull() & value.isNull(), F.lit(f"{c} out of range")))
        values.append(value.cast(types[c]).alias(c))
    widths = [F.when(F.char_length(c) > schema.COLUMN_WIDTHS[c], F.lit(f"{c} too long"))
              for c in ("customer_id", *ACCOUNT_VALUE_COLUMNS) if c in schema.COLUMN_WIDTHS and c != "churn"]
    no_id = F.when(F.col("customer_id").isNull() | (strip_ws("customer_id") == ""), F.lit("no customer_id"))
    return cleaned.select("customer_id", *values, F.coalesce(no_id, *widths, *unfit).alias("reason"))


def refresh_accounts(accounts: DataFrame, cleaned: DataFrame, load_time: Column | None = None) -> Refresh:
    """Load the cleaned export: known accounts take its values, NULLs included,
    and keep their created_at; new ones are added; all others stay.

    Rows that don't fit the table are set aside with the reason, and so are all
    rows of an id whose remaining rows differ; equal ones count as one.
    """
    load_time = F.localtimestamp() if load_time is None else load_time
    rows = _as_stored(cleaned, dict(accounts.dtypes))
    fitting = rows.filter(F.col("reason").isNull()).drop("reason")
    values = F.struct(*ACCOUNT_VALUE_COLUMNS)
    per_id = fitting.groupBy("customer_id").agg(F.min(values).alias("new"), F.max(values).alias("other"))
    agrees = F.col("new").eqNullSafe(F.col("other"))
    differing = per_id.filter(~agrees).select("customer_id", F.lit("rows of this customer_id differ").alias("reason"))
    set_aside = rows.filter(F.col("reason").isNotNull()).unionByName(fitting.join(differing, "customer_id"))
    old = accounts.select("customer_id", F.struct(*ACCOUNT_VALUE_COLUMNS).alias("old"), "created_at",
                          F.lit(True).alias("known"))
    merged = old.join(per_id.filter(agrees).select("customer_id", "new"), "customer_id", "full")
    created = F.when(F.col("known"), F.col("created_at")).otherwise(load_time.cast("timestamp_ntz"))
    table = merged.withColumn("row", F.coalesce("new", "old")).select("customer_id", "row.*", created.alias("created_at"))
    return Refresh(table=table, set_aside=set_aside)
