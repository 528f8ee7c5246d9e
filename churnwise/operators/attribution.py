"""Per-feature explanations of the linear churn score.

For a linear model with independent inputs the Shapley value of feature f
against a background set is ``coefficient_f * (z_f - mean background z_f)``,
in log-odds; the base value is the model output at the background mean, and
base plus the contributions equals each row's logit.  The background is the
whole table, so the means come from one aggregate; contributions are then a
narrow projection, and per-row orderings (top features, waterfall) are array
operations inside each row, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.functions.scorer import LinearScorer, sigmoid
from churnwise.functions.text import no_service_as_no, strip_ws


MAX_DISTINCT_INPUTS = 100_000


def _cleaned_inputs(scorer: LinearScorer) -> dict:
    """Each source column as the scorer reads it: numbers as doubles, texts
    trimmed with the no-service placeholders mapped to No."""
    out = {}
    for t in scorer.features:
        c = t.source_column
        if c is None or c in out:
            continue
        if t.kind == "numeric":
            out[c] = F.col(c).cast("double")
        else:
            out[c] = no_service_as_no(strip_ws(F.col(c).cast("string")))
    return out


def background_means(background: DataFrame, scorer: LinearScorer) -> list[float]:
    """Mean z of every feature over the background.

    Numeric z is linear in its filled input, so one average per numeric term
    suffices; categorical z is an indicator, so its mean is a share read off
    per-value counts of each cleaned input column (an exploded count with
    map-side partial aggregation; the count table is size-checked).
    """
    cleaned = _cleaned_inputs(scorer)
    cat_cols = sorted({t.source_column for t in scorer.features
                       if t.kind != "numeric" and t.source_column is not None})
    num_terms = [t for t in scorer.features if t.kind == "numeric" and t.source_column is not None]

    def filled(t):
        x = cleaned[t.source_column].cast("double")
        return F.coalesce(x, F.lit(float(t.fill_value))) if t.fill_value is not None else x

    head = background.agg(F.count(F.lit(1)).alias("n"),
                          *[F.avg(filled(t)).alias(f"a{i}") for i, t in enumerate(num_terms)]).first()
    n = head["n"]
    counts: dict[tuple, int] = {}
    if cat_cols and n:
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), cleaned[c].cast("string").alias("v"))
                                    for c in cat_cols]))
        table = background.select(pairs.alias("kv")).groupBy("kv.c", "kv.v").count()
        if table.count() > MAX_DISTINCT_INPUTS:
            raise ValueError("categorical inputs have too many distinct values to summarise")
        counts = {(r["c"], r["v"]): r["count"] for r in table.collect()}
    means = []
    num_avg = {id(t): head[f"a{i}"] for i, t in enumerate(num_terms)}
    for t in scorer.features:
        scale = t.scale if t.scale else 1.0
        if t.kind == "numeric":
            if t.source_column is None:
                avg = float(t.fill_value) if t.fill_value is not None else None
            else:
                avg = num_avg[id(t)]
            means.append((avg - t.center) / scale if avg is not None and n else 0.0)
            continue
        if not n:
            means.append(0.0)
            continue
        if t.source_column is None:
            means.append(1.0 if t.fill_value is not None and t.fill_value == t.category else 0.0)
            continue
        hits = counts.get((t.source_column, t.category), 0) if t.category is not None else 0
        if t.fill_value is not None and t.category is not None and t.fill_value == t.category:
            hits += counts.get((t.source_column, None), 0)
        means.append(hits / n)
    return means


def contributions(accounts: DataFrame, scorer: LinearScorer, background: DataFrame | None = None,
                  key: str = "customer_id") -> DataFrame:
    """One row per account: ``_contrib`` array of (feature, value, attribution)
    structs in feature order, ``base_value`` and ``logit``."""
    means = background_means(background if background is not None else accounts, scorer)
    base = scorer.intercept + sum(t.coefficient * m for t, m in zip(scorer.features, means))
    structs = []
    for t, z, m in zip(scorer.features, scorer.z_columns(), means):
        structs.append(F.struct(F.lit(t.feature).alias("feature"), z.alias("value"),
                                (F.lit(float(t.coefficient)) * (z - F.lit(float(m)))).alias("attribution")))
    return accounts.select(key, F.array(*structs).alias("_contrib"),
                           F.lit(float(base)).alias("base_value"), scorer.logit().alias("logit"))


def feature_attributions(contrib: DataFrame, key: str = "customer_id") -> DataFrame:
    return (contrib.select(key, "base_value", F.inline("_contrib"))
            .select(key, "feature", "value", "attribution", "base_value"))


def attribution_importance(contrib: DataFrame) -> DataFrame:
    """Mean absolute contribution per feature over all rows, largest first."""
    return (contrib.select(F.inline("_contrib"))
            .groupBy("feature").agg(F.avg(F.abs("attribution")).alias("mean_abs_attribution"))
            .orderBy(F.col("mean_abs_attribution").desc(), F.col("feature").asc()))


def _by_magnitude(arr: Column) -> Column:
    """Sort contributions by |attribution| descending, then feature name."""
    keyed = F.transform(arr, lambda s: F.struct(F.negative(F.abs(s["attribution"])).alias("k"),
                                                s["feature"].alias("f"), s.alias("s")))
    return F.transform(F.array_sort(keyed), lambda x: x["s"])


def top_attributions(contrib: DataFrame, n: int = 10, key: str = "customer_id") -> DataFrame:
    top = F.slice(_by_magnitude(F.col("_contrib")), 1, n)
    prob = F.round(sigmoid(F.col("logit")), 4)
    return (contrib.select(key, prob.alias("probability"), "base_value", F.posexplode(top).alias("_pos", "_c"))
            .select(key, (F.col("_pos") + 1).cast("int").alias("rank"), "_c.feature", "_c.value",
                    "_c.attribution", "probability", "base_value"))


def attribution_waterfall(contrib: DataFrame, key: str = "customer_id") -> DataFrame:
    """Running total from the base value, adding contributions by magnitude."""
    # One pass over the ordered contributions: the sum so far and the sums up to each step.
    start = F.struct(F.lit(0.0).alias("total"), F.array().cast(
        "array<struct<feature:string,attribution:double,total:double>>").alias("steps"))

    def add(acc: Column, s: Column) -> Column:
        total = acc["total"] + s["attribution"]
        step = F.struct(s["feature"].alias("feature"), s["attribution"].alias("attribution"), total.alias("total"))
        return F.struct(total.alias("total"), F.concat(acc["steps"], F.array(step)).alias("steps"))

    steps = F.aggregate(_by_magnitude(F.col("_contrib")), start, add, lambda acc: acc["steps"])
    return (contrib.select(key, "base_value", F.posexplode(steps).alias("_pos", "_s"))
            .select(key, (F.col("_pos") + 1).cast("int").alias("step"), "_s.feature", "_s.attribution",
                    (F.col("base_value") + F.col("_s.total")).alias("cumulative")))


def attribution_dependence(contrib: DataFrame, feature: str | None, key: str = "customer_id") -> DataFrame:
    """Feature value against its contribution for one feature (or all when
    ``feature`` is None)."""
    long = contrib.select(key, F.inline("_contrib"))
    if feature is not None:
        long = long.filter(F.col("feature") == feature)
    return long.select(key, "feature", "value", "attribution")
