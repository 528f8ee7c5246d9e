"""How much each account attribute speeds up or delays churn.

A proportional hazards model with a small penalty on squared coefficients,
fitted by Newton steps. Each step makes two passes over the encoded accounts:
one sums weights and weighted features per month of tenure, the other the
weighted products of features. Only those sums, whose size depends on the
number of features and months, reach Spark's driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import schema
from churnwise.functions.text import no_service_as_no, strip_ws

MAX_FEATURES = 2_000
TOLERANCE = 1e-7


def encode_for_hazards(accounts: DataFrame) -> tuple[DataFrame, list[str]]:
    """(tenure, churned, features) of the labelled accounts with a tenure of at
    least 0, and the feature names: the standardised monthly charge, then an
    indicator for each value of each categorical column. NULL sets none."""
    used = accounts.filter(F.col("churn").isin("Yes", "No") & (F.col("tenure") >= 0))
    texts = {c: no_service_as_no(strip_ws(F.col(c).cast("string"))) for c in schema.CATEGORICAL_FEATURES}
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), t.alias("value")) for c, t in texts.items()]))
    found = (used.select(pairs.alias("p")).select("p.*").filter(F.col("value").isNotNull()).distinct()
             .limit(MAX_FEATURES + 1).collect())
    if len(found) > MAX_FEATURES:
        raise ValueError(f"over {MAX_FEATURES} attribute values are too many to compare")
    values = sorted((r["name"], r["value"]) for r in found)
    charge = F.col("monthly_charges").cast("double")
    mean, deviation = used.agg(F.avg(charge), F.stddev_pop(charge)).first()
    scaled = F.coalesce((charge - F.lit(mean)) / F.lit(deviation or 1.0), F.lit(0.0))
    indicators = [F.coalesce((texts[n] == F.lit(v)).cast("double"), F.lit(0.0)) for n, v in values]
    encoded = used.select("tenure", (F.col("churn") == "Yes").alias("churned"),
                          F.array(scaled, *indicators).alias("features"))
    return encoded, ["numeric__monthly_charges", *[f"categorical__{n}_{v}" for n, v in values]]


def _features(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy().reshape(batch.num_rows, -1)


def _summed(encoded: DataFrame, sums) -> dict[int, np.ndarray]:
    """Adds up the (key, array) pairs that ``sums`` returns per batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            if batch.num_rows:
                for key, value in sums(batch):
                    total[key] = total.get(key, 0) + value
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.int64()),
                                          pa.array(total.values(), pa.list_(pa.float64()))], names=["key", "sums"])

    rows = (encoded.mapInArrow(run, "key long, sums array<double>").select("key", F.posexplode("sums"))
            .groupBy("key", "pos").agg(F.sum("col").alias("total"))
            .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("pos", "total"))).total.alias("sums")).collect())
    return {r["key"]: np.array(r["sums"]) for r in rows}


def hazard_coefficients(encoded: DataFrame, size: int, steps: int = 50) -> np.ndarray:
    """The coefficients that maximise the penalised partial likelihood."""
    def state(b: np.ndarray):
        def per_month(batch):
            x, months = _features(batch), batch.column("tenure").to_numpy()
            weight = np.exp(x @ b)
            churned = batch.column("churned").to_numpy(zero_copy_only=False)
            for month in np.unique(months):
                at = months == month
                yield int(month), np.concatenate([[weight[at].sum(), (churned & at).sum()], weight[at] @ x[at],
                                                  x[churned & at].sum(axis=0)])

        found = _summed(encoded, per_month)
        months = np.array(sorted(found))
        table = np.stack([found[m] for m in months])
        at_risk = table[::-1, [0, *range(2, 2 + size)]].cumsum(axis=0)[::-1]  # this month or later
        churned, churned_x = table[:, 1], table[:, 2 + size:].sum(axis=0)
        means = at_risk[:, 1:] / at_risk[:, :1]
        value = churned_x @ b - churned @ np.log(at_risk[:, 0]) - b @ b / 2
        return value, churned_x - churned @ means - b, months, churned, at_risk[:, 0], means

    b = np.zeros(size)
    value, slope, months, churned, at_risk, means = state(b)
    for _ in range(steps):
        share = np.cumsum(churned / at_risk)

        def products(batch, b=b, months=months, share=share):
            x = _features(batch)
            weight = np.exp(x @ b) * share[np.searchsorted(months, batch.column("tenure").to_numpy())]
            yield 0, ((x * weight[:, None]).T @ x).ravel()

        curvature = _summed(encoded, products)[0].reshape(size, size) - (means * churned[:, None]).T @ means + np.eye(size)
        step = np.linalg.solve(curvature, slope)
        if np.abs(step).max() < TOLERANCE:
            return b + step
        new = state(b + step)
        while new[0] < value - 1e-9 * abs(value):  # too far: the likelihood fell
            step = step / 2
            new = state(b + step)
        b = b + step
        value, slope, months, churned, at_risk, means = new
    raise RuntimeError(f"no maximum found in {steps} steps")
