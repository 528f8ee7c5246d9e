"""Gaussian naive Bayes whose variance floor is chosen by cross-validation.

Indicators that are nearly constant within a class get variances close to zero
and would outvote every other feature.  A floor, a share of the largest
variance, keeps them in check; its size is picked on the training rows only.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise import schema
from churnwise.operators.metrics import roc_auc
from churnwise.operators.sampling import stratified_folds

FLOORS = (1e-9, 1e-6, 1e-4, 1e-3, 1e-2, 1e-1)
BIN_SHIFT = 42  # bits of a score that its bin ignores: bins are a thousandth wide, relative to the distance from 0 or 1


@dataclass(frozen=True)
class GaussianBayes:
    """Log odds of class 1 as x² · square + x · linear + constant, one column per variance floor."""

    square: np.ndarray
    linear: np.ndarray
    constant: np.ndarray

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        odds = rows**2 @ self.square + rows @ self.linear + self.constant
        return 1.0 / (1.0 + np.exp(-np.clip(odds, -700, 700)))

    def score(self, features: str | Column = "features") -> Column:
        """Posterior probability of class 1 under the first floor."""
        @F.pandas_udf("double")
        def posterior(values: pd.Series) -> pd.Series:
            return pd.Series(self.probabilities(np.stack(values))[:, 0] if len(values) else [], dtype=float)

        return posterior(features)


def _from_sums(sums: np.ndarray, floors: tuple[float, ...]) -> GaussianBayes:
    """``sums``: per class the row count, then the feature sums, then the sums of squares."""
    if not sums[:, 0].all():
        raise ValueError("naive Bayes needs training rows of both classes")
    size = (sums.shape[1] - 1) // 2
    mean = sums[:, 1:size + 1] / sums[:, :1]
    variance = np.maximum(sums[:, size + 1:] / sums[:, :1] - mean**2, 0.0)
    floored = variance[..., None] + np.array(floors) * (variance.max() or 1.0)
    mean = mean[..., None]
    constant = np.log(sums[:, :1]) - 0.5 * (np.log(floored) + mean**2 / floored).sum(axis=1)
    return GaussianBayes(*(part[1] - part[0] for part in (-0.5 / floored, mean / floored, constant)))


def _bins(scores: np.ndarray) -> np.ndarray:
    """Bins in the order of the scores, narrower towards 0 and 1, where most scores lie."""
    half, near = np.array([0.5, 0.0]).view(np.int64)[0] >> BIN_SHIFT, np.where(scores < 0.5, scores, 1 - scores)
    place = near.view(np.int64) >> BIN_SHIFT
    return np.where(scores < 0.5, place, 2 * half - place)


def _area_bounds(rows: DataFrame, score: Callable, models: int) -> np.ndarray:
    """Least and greatest ROC AUC that each model can have, by the labels in the bins of its scores."""
    @F.pandas_udf("array<long>")
    def bins(values: pd.Series, fold: pd.Series) -> pd.Series:
        return pd.Series(list(_bins(score(values, fold))))

    counts = (rows.select("label", F.posexplode(bins("features", "fold")).alias("model", "bin")).groupBy("model", "bin")
              .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") == 0).alias("neg")))
    below = Window.partitionBy("model").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1)
    pos, neg = F.col("pos").cast("double"), F.col("neg").cast("double")
    found = (counts.withColumn("below", F.coalesce(F.sum("neg").over(below), F.lit(0))).groupBy("model")
             .agg(F.sum(pos * F.col("below")).alias("sure"), F.sum(pos * neg).alias("open"), (F.sum(pos) * F.sum(neg)).alias("pairs")))
    bounds = np.zeros((models, 2))
    for row in found.collect():
        bounds[row["model"]] = row["sure"] / row["pairs"], (row["sure"] + row["open"]) / row["pairs"]
    return bounds


def _highest_area(rows: DataFrame, score: Callable, models: int) -> int:
    """The model with the highest ROC AUC, the first on a tie.

    One pass bounds the areas of all models; only those that may be the
    highest are then ranked score by score.
    """
    low, high = _area_bounds(rows, score, models).T
    left = np.flatnonzero(high >= low.max() - 1e-12)
    if len(left) == 1:
        return int(left[0])

    @F.pandas_udf("array<double>")
    def scores(values: pd.Series, fold: pd.Series) -> pd.Series:
        return pd.Series(list(score(values, fold)[:, left]))

    scored = rows.select(F.col("label").cast("int").alias("label"), scores("features", "fold").alias("scores")).persist()
    areas = [roc_auc(scored.select("label", F.col("scores")[i].alias("score"))).first()[0] for i in range(len(left))]
    scored.unpersist()
    return int(left[int(np.argmax(areas))])


def fit_gaussian_bayes(train: DataFrame, folds: int = 5, floors: tuple[float, ...] = FLOORS,
                       seed: int = schema.DEFAULT_SEED) -> GaussianBayes:
    """Fit on rows (customer_id, label 0/1, features array<double>).

    One aggregate gives the sums of every fold and class, from which the model
    of all rows and the model without each fold follow.  The floor with the
    highest ROC AUC over the out-of-fold scores wins, the smallest on a tie.
    """
    rows = stratified_folds(train.select("customer_id", "label", "features"), "label", folds, seed,
                            order_cols=["customer_id", "features", "label"]).persist()
    vector = array_to_vector("features")
    squares = array_to_vector(F.transform("features", lambda x: x * x))
    found = rows.groupBy("fold", "label").agg(
        F.count(F.lit(1)).alias("n"), Summarizer.sum(vector).alias("x"), Summarizer.sum(squares).alias("xx")).collect()
    sums = np.zeros((folds, 2, 1 + 2 * len(found[0]["x"])))
    for row in found:
        sums[row["fold"], int(row["label"])] = [row["n"], *row["x"], *row["xx"]]
    total = sums.sum(axis=0)
    without = [_from_sums(total - own, floors) for own in sums]

    def held_out_scores(values: pd.Series, fold: pd.Series) -> np.ndarray:
        scores = np.empty((len(values), len(floors)))
        for i in fold.unique():
            at = (fold == i).to_numpy()
            scores[at] = without[i].probabilities(np.stack(values[at]))
        return scores

    best = _highest_area(rows, held_out_scores, len(floors)) if len(floors) > 1 else 0
    rows.unpersist()
    return _from_sums(total, (floors[best],))
