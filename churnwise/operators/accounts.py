"""Writing sign-ups into the account table.

* ``seed_accounts`` inserts only keys that are new, like an insert that ignores
  conflicts; a key repeated among sign-ups keeps its earliest row.
* ``register_batches`` applies batches atomically in batch order: a batch with
  any conflict is rejected whole.

Whether a batch is accepted depends on which earlier batches were accepted
(a shared key blocks the later batch), so acceptance is decided in rounds:
in each round every undecided batch whose keys are first claimed by itself is
accepted, and every batch sharing a key with an earlier accepted batch is
rejected.  The lowest undecided batch is always decided, so the rounds end;
in practice a handful suffice.  Each round is two aggregates over sign-up
rows (per key, then per batch) and never pairs batches with each other.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import schema

KEY_WIDTH = schema.COLUMN_WIDTHS["customer_id"]
ACCOUNT_VALUE_COLUMNS = [c for c in schema.ACCOUNT_COLUMNS if c not in ("customer_id", "created_at")]


def _valid_key(key: str = "customer_id"):
    return F.col(key).isNotNull() & (F.char_length(F.col(key)) <= KEY_WIDTH)


def _as_accounts(rows: DataFrame, accounts: DataFrame, load_time) -> DataFrame:
    types = dict(accounts.dtypes)
    cols = [F.col("customer_id")]
    for c in ACCOUNT_VALUE_COLUMNS:
        src = F.col(c) if c in rows.columns else F.lit(None)
        cols.append(src.cast(types.get(c, "string")).alias(c))
    cols.append(load_time.cast("timestamp_ntz").alias("created_at"))
    return rows.select(*cols)


@dataclass
class SeedResult:
    table: DataFrame
    inserted: DataFrame
    rejected: DataFrame


def seed_accounts(accounts: DataFrame, signups: DataFrame, load_time=None) -> SeedResult:
    """Insert sign-ups whose key is valid and absent; the earliest row (lowest
    batch, then submission time) wins for a repeated key."""
    load_time = load_time if load_time is not None else F.localtimestamp()
    value_cols = [c for c in ACCOUNT_VALUE_COLUMNS if c in signups.columns]
    valid = signups.filter(_valid_key())
    fresh = valid.join(accounts.select("customer_id"), "customer_id", "left_anti")
    first = F.min(F.struct("batch_id", "submitted_at", *value_cols))
    winners = fresh.groupBy("customer_id").agg(first.alias("_w")).select("customer_id", "_w.*")
    inserted = _as_accounts(winners, accounts, load_time)
    table = accounts.unionByName(inserted, allowMissingColumns=True)
    rejected = signups.filter(~_valid_key())
    return SeedResult(table=table, inserted=inserted, rejected=rejected)


@dataclass
class RegistrationResult:
    outcome: DataFrame
    appended: DataFrame
    rounds: int


def register_batches(accounts: DataFrame, signups: DataFrame, checkpoint, load_time=None) -> RegistrationResult:
    """Decide every batch and return the per-batch outcome and the rows to append.

    ``checkpoint`` materialises a small DataFrame (one row per batch) between
    rounds so lineage does not grow with the round count.  Joins merge sorted
    rows: keys and batches grow with the sign-ups, so none is sent whole to
    every task.
    """
    load_time = load_time if load_time is not None else F.localtimestamp()
    key = "customer_id"
    existing = accounts.select(key).distinct().withColumn("_in_db", F.lit(True))
    per_batch_key = signups.groupBy("batch_id", key).agg(F.count(F.lit(1)).alias("_n_bk"))
    rows = (signups.join(per_batch_key.hint("merge"), ["batch_id", key], "left")
            .join(existing.hint("merge"), key, "left")
            .withColumn("_static_bad", ~_valid_key() | F.coalesce(F.col("_in_db"), F.lit(False))
                        | (F.col("_n_bk") > 1)))
    batches = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"),
                                           F.count_if("_static_bad").alias("_static"))
    # Rows of statically clean batches: keys non-NULL, unique in batch, new.
    clean_batches = batches.filter(F.col("_static") == 0).select("batch_id")
    cand = checkpoint(rows.join(clean_batches.hint("merge"), "batch_id", "left_semi").select("batch_id", key))
    state = checkpoint(clean_batches.withColumn("_status", F.lit(0)))

    rounds = 0
    while True:  # each round decides at least the first open batch
        rounds += 1
        live = cand.join(state.filter(F.col("_status") >= 0).hint("merge"), "batch_id")
        per_key = live.groupBy(key).agg(
            F.min("batch_id").alias("_first"),
            F.min(F.when(F.col("_status") == 1, F.col("batch_id"))).alias("_acc"))
        verdict = (live.filter(F.col("_status") == 0).join(per_key.hint("merge"), key)
                   .groupBy("batch_id")
                   .agg(F.max(F.coalesce(F.col("_acc") < F.col("batch_id"), F.lit(False))).alias("_blocked"),
                        F.min(F.col("_first") == F.col("batch_id")).alias("_first_all")))
        new_state = (state.join(verdict.hint("merge"), "batch_id", "left")
                     .select("batch_id", F.when(F.col("_status") != 0, F.col("_status"))
                             .when(F.col("_blocked"), F.lit(-1))
                             .when(F.col("_first_all"), F.lit(1))
                             .otherwise(F.lit(0)).alias("_status")))
        state = checkpoint(new_state)
        if state.filter(F.col("_status") == 0).limit(1).count() == 0:
            break

    accepted = state.filter(F.col("_status") == 1).select("batch_id").hint("merge")
    first_accepted = (cand.join(accepted, "batch_id", "left_semi")
                      .groupBy(key).agg(F.min("batch_id").alias("_acc_first")))
    scored_rows = (rows.join(first_accepted.hint("merge"), key, "left")
                   .withColumn("_bad", F.col("_static_bad")
                               | F.coalesce(F.col("_acc_first") < F.col("batch_id"), F.lit(False))))
    outcome = (scored_rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"),
                                                  F.count_if("_bad").alias("conflicts"))
               .join(accepted.withColumn("accepted", F.lit(True)).hint("merge"), "batch_id", "left")
               .select("batch_id", "rows", "conflicts", F.coalesce("accepted", F.lit(False)).alias("accepted")))
    appended = _as_accounts(signups.join(accepted, "batch_id", "left_semi"), accounts, load_time)
    return RegistrationResult(outcome=outcome, appended=appended, rounds=rounds)
