"""Loading the cleaned export into the account table."""

import datetime as dt
from decimal import Decimal

from churnwise import schema
from churnwise.operators.accounts import ACCOUNT_VALUE_COLUMNS
from churnwise.operators.refresh import refresh_accounts
from churnwise.plans import accounts as plans
from churnwise.plans.cleaning import cleaned_accounts
from churnwise.sources import tables as T

TYPES = {"senior_citizen": "int", "tenure": "int", "monthly_charges": "double", "total_charges": "double"}


def cleaned(spark, rows):
    """Cleaned rows from dicts; columns that a row lacks are NULL."""
    names = ["customer_id", *ACCOUNT_VALUE_COLUMNS, "churn_flag"]
    ddl = ", ".join(f"{c} {'int' if c == 'churn_flag' else TYPES.get(c, 'string')}" for c in names)
    return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], ddl)


def test_refresh_updates_adds_keeps_and_sets_aside(spark):
    made = dt.datetime(2024, 5, 1)
    old = [tuple({"customer_id": c, "gender": "Male", "tenure": 3, "created_at": made}.get(k)
                 for k in schema.ACCOUNT_COLUMNS) for c in ("kept", "updated", "unclear")]
    accounts = spark.createDataFrame(old, schema.ACCOUNT_DDL)
    rows = [
        {"customer_id": "updated", "tenure": 4, "monthly_charges": 1.005, "churn_flag": 1},
        {"customer_id": "updated", "tenure": 4, "monthly_charges": 1.005, "churn_flag": 1},
        {"customer_id": "new", "gender": "Female", "churn_flag": 0},
        {"customer_id": "unclear", "tenure": 1, "churn_flag": 0},
        {"customer_id": "unclear", "churn_flag": 0},
        {"customer_id": None, "churn_flag": 0}, {"customer_id": " ", "churn_flag": 0},
        {"customer_id": "wide", "gender": "x" * 11, "churn_flag": 0},
        {"customer_id": "dear", "monthly_charges": 1e6, "churn_flag": 0},
    ]
    result = refresh_accounts(accounts, cleaned(spark, rows))
    table = {r["customer_id"]: r for r in result.table.collect()}
    assert table.keys() == {"kept", "updated", "unclear", "new"}
    assert table["kept"]["gender"] == "Male" and table["unclear"]["tenure"] == 3
    updated = table["updated"]
    assert (updated["gender"], updated["tenure"], updated["churn"]) == (None, 4, "Yes")
    assert updated["monthly_charges"] == Decimal("1.01") and updated["created_at"] == made
    assert table["new"]["churn"] == "No" and table["new"]["created_at"] is not None
    reasons = sorted((r["customer_id"] or "", r["reason"]) for r in result.set_aside.collect())
    assert reasons == [("", "no customer_id"), (" ", "no customer_id"), ("dear", "monthly_charges out of range"),
                       ("unclear", "rows of this customer_id differ"), ("unclear", "rows of this customer_id differ"),
                       ("wide", "gender too long")]
    assert dict(result.table.dtypes) == dict(accounts.dtypes)


def test_loading_the_same_export_again_changes_nothing(spark, odd_dir, tmp_path):
    export, accounts = cleaned_accounts(spark, odd_dir), T.accounts(spark, odd_dir)
    once = plans.run_refresh(spark, accounts, export, str(tmp_path / "once"))
    twice = plans.run_refresh(spark, once, export, str(tmp_path / "twice"))
    assert once.columns == schema.ACCOUNT_COLUMNS
    assert once.count() == twice.count() and once.exceptAll(twice).isEmpty()
    assert accounts.join(once, "customer_id", "left_anti").isEmpty()
