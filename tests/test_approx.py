"""Approximate quantiles: each answer is an actual value whose rank lies
within 0.001 n of the requested one; the high-value list is complete above
its threshold."""

from pathlib import Path

import numpy as np
import pandas as pd

from churnwise.plans import accounts


def test_quantile_ranks_within_bound(spark, sf_small):
    acc = pd.read_parquet(Path(sf_small) / "account_db.parquet")
    got = accounts.approx_numeric_quantiles(spark, sf_small).toPandas()
    for _, r in got.iterrows():
        x = np.sort(acc[r.column_name].dropna().astype(float).to_numpy())
        n = len(x)
        assert r.value in set(x)
        lo = np.searchsorted(x, r.value, side="left")
        hi = np.searchsorted(x, r.value, side="right")
        target = r.probability * n
        assert lo - 0.001 * n - 1 <= target <= hi + 0.001 * n + 1


def test_approx_high_value_complete(spark, sf_small):
    acc = pd.read_parquet(Path(sf_small) / "account_db.parquet")
    got = accounts.approx_high_value_customers(spark, sf_small).toPandas()
    thr = got.threshold.iloc[0]
    expected = set(acc[acc.monthly_charges.astype(float) >= thr].customer_id)
    assert set(got.customer_id) == expected
