"""Batch registration, seeding, splits and folds against brute-force versions
on small inputs built here (keys and batches are made up for the test)."""

import math
import random

import pandas as pd
from pyspark.sql import functions as F

from churnwise.operators import accounts as AC
from churnwise.operators import sampling as S

ACC_DDL = "customer_id string, gender string, tenure int, churn string, created_at timestamp_ntz"
SIGN_DDL = "customer_id string, batch_id bigint, submitted_at timestamp_ntz, gender string, tenure int"


def _brute_register(existing, signups):
    taken = set(existing)
    out = {}
    for b in sorted({r[1] for r in signups}):
        rows = [r for r in signups if r[1] == b]
        keys = [r[0] for r in rows]
        bad = [k is None or len(k) > 20 or k in taken or keys.count(k) > 1 for k in keys]
        ok = not any(bad)
        if ok:
            taken |= set(keys)
        out[b] = ok
    return out


def _random_case(rng, n_batches=12):
    pool = [f"K{i:03d}" for i in range(25)] + [None, "X" * 25]
    existing = rng.sample(pool[:25], 4)
    signups = []
    for b in range(n_batches):
        for _ in range(rng.randint(1, 4)):
            signups.append((rng.choice(pool + pool[:25]), b * 10 + 5, None, "F", 1))
    return existing, signups


def test_registration_matches_sequential_rule(spark):
    rng = random.Random(7)
    for _ in range(6):
        existing, signups = _random_case(rng)
        acc = spark.createDataFrame([(k, "M", 3, "No", None) for k in existing], ACC_DDL)
        sign = spark.createDataFrame(signups, SIGN_DDL)
        res = AC.register_batches(acc, sign, checkpoint=lambda df: df.checkpoint(eager=True))
        got = {r["batch_id"]: r["accepted"] for r in res.outcome.collect()}
        assert got == _brute_register(existing, signups)
        appended = res.appended.count()
        assert appended == sum(1 for r in signups if got[r[1]])
        conflicts = {r["batch_id"]: r["conflicts"] for r in res.outcome.collect()}
        assert all(conflicts[b] == 0 for b, ok in got.items() if ok)
        assert all(conflicts[b] > 0 for b, ok in got.items() if not ok)


def test_chain_of_shared_keys_is_decided_in_order(spark):
    # Batch 1 takes A; batch 2 (A, B) is blocked; batch 3 (B) is then free.
    acc = spark.createDataFrame([("Z", "M", 1, "No", None)], ACC_DDL)
    sign = spark.createDataFrame([("A", 1, None, "F", 1), ("A", 2, None, "F", 1), ("B", 2, None, "F", 1),
                                  ("B", 3, None, "F", 1)], SIGN_DDL)
    res = AC.register_batches(acc, sign, checkpoint=lambda df: df.checkpoint(eager=True))
    got = {r["batch_id"]: (r["accepted"], r["conflicts"]) for r in res.outcome.collect()}
    assert got == {1: (True, 0), 2: (False, 1), 3: (True, 0)}


def test_seeding_keeps_existing_and_first_signup(spark):
    acc = spark.createDataFrame([("A", "M", 5, "No", None)], ACC_DDL)
    sign = spark.createDataFrame([
        ("A", 1, None, "F", 0),            # conflict: skipped
        ("B", 2, None, "F", 1), ("B", 1, None, "M", 2),   # repeated: batch 1 wins
        (None, 1, None, "F", 0), ("Y" * 21, 1, None, "F", 0),  # rejected keys
    ], SIGN_DDL)
    res = AC.seed_accounts(acc, sign)
    rows = {r["customer_id"]: r for r in res.table.collect()}
    assert set(rows) == {"A", "B"}
    assert rows["A"]["gender"] == "M" and rows["B"]["gender"] == "M" and rows["B"]["tenure"] == 2
    assert rows["B"]["created_at"] is not None
    assert res.rejected.count() == 2


def _labelled(spark, n=1037, seed=3):
    rng = random.Random(seed)
    rows = [(f"C{i}", int(rng.random() < 0.27), rng.random()) for i in range(n)]
    rows += [rows[0]]  # an exact repeat row
    return spark.createDataFrame(rows, "customer_id string, label int, x double")


def test_stratified_split_quota_and_partition_independence(spark):
    df = _labelled(spark)
    a = S.stratified_split(df, "label").toPandas()
    b = S.stratified_split(df.repartition(7), "label").toPandas()
    n = len(a)
    counts = a.groupby("label").size()
    quota = S.test_quotas(counts.to_dict())
    assert (a.split == "test").sum() == math.ceil(0.2 * n)
    for c, q in quota.items():
        assert ((a.label == c) & (a.split == "test")).sum() == q
    key = ["customer_id", "label", "x", "split"]
    assert a.sort_values(key).reset_index(drop=True)[key].equals(b.sort_values(key).reset_index(drop=True)[key])


def test_folds_balanced_within_class(spark):
    df = _labelled(spark)
    f = S.stratified_folds(df, "label", k=5).toPandas()
    for c, g in f.groupby("label"):
        sizes = g.fold.value_counts().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1
        assert (abs(sizes - len(g) / 5) < 1).all()


def test_random_split_exact_and_seeded(spark):
    df = _labelled(spark)
    a = S.random_split(df).toPandas()
    assert (a.split == "test").sum() == math.ceil(0.2 * len(a))
    again = S.random_split(df.repartition(3)).toPandas()
    assert sorted(a[a.split == "test"].customer_id) == sorted(again[again.split == "test"].customer_id)


def test_seeded_sample_exact_size(spark):
    df = _labelled(spark)
    s1 = [r[0] for r in S.seeded_sample(df, 200, 42).select("customer_id").collect()]
    s2 = [r[0] for r in S.seeded_sample(df.repartition(5), 200, 42).select("customer_id").collect()]
    assert len(s1) == 200 and s1 == s2
    small = df.limit(10)
    assert S.seeded_sample(small, 200, 42).count() == 10


def test_class_weights_balance(spark):
    df = _labelled(spark)
    w = S.class_weights(df, "label").groupBy("label").agg(F.sum("weight").alias("w")).toPandas()
    assert abs(w.w.iloc[0] - w.w.iloc[1]) < 1e-6
