"""Account-table jobs: seeding new keys from sign-ups, atomic batch
registration, and the approximate high-value queries for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import accounts as AC
from churnwise.operators import refresh as RF
from churnwise.plans.cleaning import cleaned_accounts
from churnwise.session import checkpoint_root, job_output_dir
from churnwise.sources import tables as T
from churnwise.sources.files import write_json_record

APPROX_ACCURACY = 10_000  # rank error at most n / accuracy


def run_seeding(spark: SparkSession, accounts: DataFrame, signups: DataFrame, out_dir: str) -> DataFrame:
    """Write the resulting account table, the rejected sign-ups and the
    inserted/skipped counts under ``out_dir``; return the written table."""
    result = AC.seed_accounts(accounts, signups)
    result.table.write.mode("overwrite").parquet(f"{out_dir}/account_db")
    result.rejected.write.mode("overwrite").parquet(f"{out_dir}/rejected")
    table = spark.read.parquet(f"{out_dir}/account_db")
    inserted = table.count() - accounts.count()
    write_json_record(spark, {"inserted": inserted, "skipped": signups.count() - inserted},
                      f"{out_dir}/seeding_report")
    return table


def account_table_seeding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert sign-ups into the account table only where the key is new."""
    out = job_output_dir(spark, "account_table_seeding")
    return run_seeding(spark, T.accounts(spark, base_dir), T.signups(spark, base_dir), out)


def run_registration(spark: SparkSession, accounts: DataFrame, signups: DataFrame, out_dir: str) -> DataFrame:
    """Decide every batch, append accepted batches to a copy of the account
    table under ``out_dir`` and write the per-batch outcome."""
    checkpoint_root(spark)
    result = AC.register_batches(accounts, signups, checkpoint=lambda df: df.checkpoint(eager=True))
    result.outcome.write.mode("overwrite").parquet(f"{out_dir}/batch_outcome")
    accounts.unionByName(result.appended).write.mode("overwrite").parquet(f"{out_dir}/account_db")
    return spark.read.parquet(f"{out_dir}/batch_outcome")


def account_registration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register sign-up batches atomically and report each batch's outcome."""
    out = job_output_dir(spark, "account_registration")
    return run_registration(spark, T.accounts(spark, base_dir), T.signups(spark, base_dir), out)


def account_export_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts missing on either side, contradicting themselves or changed, and in which columns."""
    return RF.reconcile_export(T.raw_accounts(spark, base_dir), T.accounts(spark, base_dir))


def run_refresh(spark: SparkSession, accounts: DataFrame, cleaned: DataFrame, out_dir: str) -> DataFrame:
    """Write the refreshed account table and the rows set aside, with the
    reason, under ``out_dir``; return the written table."""
    result = RF.refresh_accounts(accounts, cleaned)
    result.set_aside.write.mode("overwrite").parquet(f"{out_dir}/set_aside")
    result.table.write.mode("overwrite").parquet(f"{out_dir}/account_db")
    return spark.read.parquet(f"{out_dir}/account_db")


def account_table_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the cleaned raw export into the account table."""
    out = job_output_dir(spark, "account_table_refresh")
    return run_refresh(spark, T.accounts(spark, base_dir), cleaned_accounts(spark, base_dir), out)


def approx_high_value_customers(spark: SparkSession, base_dir: str, quantile: float = 0.8) -> DataFrame:
    """Accounts at or above an approximate charge quantile (rank error at most
    n / 10,000), for tables too large for an exact percentile."""
    acc = T.accounts(spark, base_dir)
    x = F.col("monthly_charges").cast("double")
    threshold = acc.agg(F.percentile_approx(x, quantile, APPROX_ACCURACY)).scalar()
    return (acc.filter(x >= threshold)
            .select("customer_id", "monthly_charges", threshold.alias("threshold"))
            .orderBy(F.col("monthly_charges").desc(), F.col("customer_id")))


QUANTILE_COLUMNS = ["tenure", "monthly_charges", "total_charges"]
PROBABILITIES = [0.1, 0.25, 0.5, 0.75, 0.9]


def approx_numeric_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quartiles and deciles of tenure and charges: one
    mergeable-sketch aggregate, so the table is scanned once."""
    acc = T.accounts(spark, base_dir)
    probs = F.array(*[F.lit(p) for p in PROBABILITIES])
    agg = acc.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, APPROX_ACCURACY).alias(c)
                    for c in QUANTILE_COLUMNS])
    rows = []
    for c in QUANTILE_COLUMNS:
        for i, p in enumerate(PROBABILITIES):
            rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("probability"),
                                 F.col(c)[i].alias("value")))
    return agg.select(F.inline(F.array(*rows)))
