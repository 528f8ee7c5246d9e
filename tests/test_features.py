"""The fitted feature transformer against a pandas re-implementation, and
save/load of the fitted state."""

import tempfile
from pathlib import Path

import numpy as np
import pandas as pd

from churnwise import schema
from churnwise.operators.features import FeatureEncoder, FeatureEncoderModel
from churnwise.plans.ml import feature_matrix


def _expected(acc: pd.DataFrame) -> tuple[list[str], np.ndarray]:
    fit = acc[acc.churn.notna()]
    cols, names = [], []
    for c in schema.NUMERIC_FEATURES:
        x = fit[c].astype(float)
        med = x.median()
        filled = x.fillna(med)
        mean, sd = filled.mean(), filled.std(ddof=0)
        sd = sd if sd else 1.0
        cols.append(((acc[c].astype(float).fillna(med) - mean) / sd).to_numpy())
        names.append(f"numeric__{c}")
    for c in schema.CATEGORICAL_FEATURES:
        def text(s):
            return s.map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else str(int(v)) if c == "senior_citizen" else str(v).strip())
        t = text(fit[c])
        counts = t.dropna().value_counts()
        mode = sorted(counts[counts == counts.max()].index)[0] if len(counts) else None
        cats = sorted(set(t.fillna(mode).dropna()))
        full = text(acc[c]).fillna(mode)
        for v in cats:
            cols.append((full == v).astype(float).to_numpy())
            names.append(f"categorical__{c}_{v}")
    return names, np.column_stack(cols)


def test_feature_matrix_matches_pandas(spark, sf_tiny):
    acc = pd.read_parquet(Path(sf_tiny) / "account_db.parquet")
    acc["senior_citizen"] = acc["senior_citizen"].astype("float")
    names, want = _expected(acc)
    got = feature_matrix(spark, sf_tiny).toPandas().set_index("customer_id").loc[acc.customer_id]
    mat = np.array(got.features.tolist())
    assert mat.shape == want.shape
    assert np.allclose(mat, want, atol=1e-9)


def test_encoder_save_and_load(spark, sf_tiny):
    acc = spark.read.parquet(str(Path(sf_tiny) / "account_db.parquet"))
    model = FeatureEncoder(outputCol="features").fit(acc)
    path = tempfile.mkdtemp(prefix="enc-") + "/m"
    model.write().overwrite().save(path)
    again = FeatureEncoderModel.load(path)
    a = [r[0] for r in model.transform(acc).select("features").collect()]
    b = [r[0] for r in again.transform(acc).select("features").collect()]
    assert a == b and again.feature_names() == model.feature_names()


def test_range_of_each_slot(spark):
    from churnwise.operators.features import fit_minmax
    rows = spark.createDataFrame([([3.0, None, -1.0],), ([1.0, None, 4.0],), (None,)], "features array<double>")
    assert fit_minmax(rows, "features", 4) == [[1.0, None, -1.0, None], [3.0, None, 4.0, None]]
