"""The hazard model's coefficients must be the maximum that defines them."""

import math

import numpy as np
import pytest

from churnwise.operators.hazards import encode_for_hazards
from churnwise.plans import retention
from churnwise.sources import tables as T


@pytest.mark.parametrize("folder", ["sf_tiny", "odd_dir"])
def test_the_slope_is_zero_at_the_result(spark, folder, request):
    base = request.getfixturevalue(folder)
    encoded, names = encode_for_hazards(T.accounts(spark, base))
    rows = encoded.collect()
    found = {r["feature"]: math.log(r["hazard_ratio"]) for r in retention.churn_hazard_ratios(spark, base).collect()}
    assert list(found) == names
    b = np.array([found[n] for n in names])
    x = np.array([r["features"] for r in rows])
    tenure = np.array([r["tenure"] for r in rows])
    weight = np.exp(x @ b)
    slope = -b
    for i, r in enumerate(rows):
        if r["churned"]:
            at_risk = tenure >= r["tenure"]
            slope = slope + x[i] - weight[at_risk] @ x[at_risk] / weight[at_risk].sum()
    # The penalty bends the likelihood by at least 1, so the slope bounds the distance to the maximum.
    assert np.abs(slope).max() < 1e-5
