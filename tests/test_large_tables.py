"""Queries stay affordable on large tables: each step's work is done once, and rows are neither piled up nor sent to all."""

from churnwise.operators import accounts as AC
from churnwise.operators.attribution import attribution_waterfall
from churnwise.operators.audit import _orphans
from churnwise.operators.hotspots import churn_hotspots
from churnwise.sources import tables as T


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_waterfall_sorts_each_account_once(spark):
    contrib = spark.createDataFrame(
        [("A", 0.5, [("x", 1.0, 0.25), ("z", 1.0, -2.0), ("b", 0.0, 0.25)])],
        "customer_id string, base_value double, _contrib array<struct<feature:string,value:double,attribution:double>>")
    found = attribution_waterfall(contrib)
    assert [tuple(r) for r in found.orderBy("step").collect()] == [
        ("A", 1, "z", -2.0, -1.5), ("A", 2, "b", 0.25, -1.25), ("A", 3, "x", 0.25, -1.0)]
    assert _plan(found).count("array_sort") == 1


def test_hotspots_deal_out_the_counted_accounts(spark, sf_tiny):
    assert "Repartition" in _plan(churn_hotspots(T.accounts(spark, sf_tiny)))


def test_registration_sends_no_table_to_all_tasks(spark, sf_tiny):
    result = AC.register_batches(T.accounts(spark, sf_tiny), T.signups(spark, sf_tiny), lambda df: df.checkpoint(eager=True))
    for df in (result.outcome, result.appended):
        assert "BroadcastHashJoin" not in df._jdf.queryExecution().executedPlan().toString()


def test_orphan_check_sends_no_keys_to_all_tasks(spark, tmp_path):
    for name, keys in (("log", ["a", "b", "b", None, "c"]), ("accounts", ["a", "a", None])):
        spark.createDataFrame([(k,) for k in keys], "customer_id string").write.parquet(str(tmp_path / name))
    found = _orphans(spark.read.parquet(str(tmp_path / "log")), spark.read.parquet(str(tmp_path / "accounts")), "customer_id")
    assert found.first()[0] == 3
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    # Repeated keys are counted before the join.
    assert "HashAggregate(keys=[customer_id" in plan.split("SortMergeJoin")[1]
