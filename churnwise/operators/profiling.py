"""Profiling: NULL counts, distinct values, summaries, distributions and
correlations.

Per-column statistics are computed in one aggregate over the table (one scan,
partial aggregation per task) and turned into long ``(column, ...)`` rows with
``stack``; per-value counts unpivot first and then aggregate, so every map task
reduces its rows before the shuffle.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise import schema


def _stack(names: list[str], exprs_per_name: list[list[str]], out_cols: list[str]) -> str:
    parts = []
    for name, exprs in zip(names, exprs_per_name):
        parts.append(", ".join([f"'{name}'"] + exprs))
    return f"stack({len(names)}, {', '.join(parts)}) as ({', '.join(out_cols)})"


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count and share of every column, most missing first."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    stacked = agg.selectExpr(
        "_rows", _stack(cols, [[f"_n{i}"] for i in range(len(cols))], ["column_name", "null_count"]))
    return (stacked.select("column_name", "null_count",
                           F.try_divide(F.col("null_count").cast("double"), F.col("_rows")).alias("null_fraction"))
            .orderBy(F.col("null_count").desc(), F.col("column_name").asc()))


def row_null_count(df: DataFrame, key: str = "export_row", label: str = "customerID",
                   min_nulls: int = 2) -> DataFrame:
    """Rows missing at least ``min_nulls`` values, with how many they miss."""
    nulls = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
    return (df.select(key, label, nulls.cast("int").alias("nulls"))
            .filter(F.col("nulls") >= min_nulls))


def distinct_values(df: DataFrame, exclude=("customerID",)) -> DataFrame:
    """Every distinct value (NULL included) of every text column with its count."""
    cols = [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("_kv"))
    return (long.groupBy("_kv.column_name", "_kv.value").agg(F.count(F.lit(1)).alias("rows"))
            .select("column_name", "value", "rows"))


def class_balance(accounts: DataFrame, label: str = "churn") -> DataFrame:
    """Rows per non-NULL label, most common first, with the share of labelled rows."""
    counts = accounts.filter(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    # The window runs over the aggregated labels only, never over accounts.
    total = F.sum("rows").over(Window.partitionBy())
    return (counts.select(label, "rows", (F.col("rows") / total).alias("share"))
            .orderBy(F.col("rows").desc(), F.col(label).asc()))


DESCRIBE_COLUMNS = ["senior_citizen", "tenure", "monthly_charges", "total_charges"]


def describe_numeric(df: DataFrame, columns=None) -> DataFrame:
    """Count, mean, sample sd, min, interpolated quartiles and max per column.

    Quartiles use the exact ``percentile`` aggregate, whose buffer holds one
    counter per distinct value: bounded for months and cents.
    """
    columns = list(columns or DESCRIBE_COLUMNS)
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"c{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
                 F.min(x).alias(f"lo{i}"), F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"q{i}"),
                 F.max(x).alias(f"hi{i}")]
    agg = df.agg(*aggs)
    exprs = [[f"c{i}", f"m{i}", f"s{i}", f"lo{i}", f"q{i}[0]", f"q{i}[1]", f"q{i}[2]", f"hi{i}"]
             for i in range(len(columns))]
    out = ["column_name", "count", "mean", "stddev", "min", "q25", "q50", "q75", "max"]
    stacked = agg.selectExpr(_stack(columns, exprs, out))
    return stacked.select("column_name", "count", *[F.col(c).cast("double").alias(c) for c in out[2:]])


BOX_COLUMNS = ["tenure", "monthly_charges", "total_charges"]


def _long_values(df: DataFrame, columns, label: str) -> DataFrame:
    """(column_name, churn_group, value) with each row in group 'all' and in
    its own non-NULL label group."""
    groups = F.filter(F.array(F.lit("all"), F.col(label)), lambda g: g.isNotNull())
    vals = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
                               for c in columns]))
    return (df.select(groups.alias("_groups"), vals.alias("_kv"))
            .select("_kv.column_name", F.explode("_groups").alias("churn_group"), "_kv.value")
            .filter(F.col("value").isNotNull()))


def box_stats(accounts: DataFrame, columns=None, label: str = "churn") -> DataFrame:
    """Quartiles, 1.5-IQR whiskers and outlier counts, overall and per label.

    Pass one computes the quartiles per (column, group); the result has one
    row per column and label value, so it is broadcast for pass two, which
    finds the whiskers and counts the outliers.
    """
    columns = list(columns or BOX_COLUMNS)
    long = _long_values(accounts, columns, label)
    quart = (long.groupBy("column_name", "churn_group")
             .agg(F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))
             .select("column_name", "churn_group", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                     F.col("_q")[2].alias("q3")))
    fenced = quart.withColumn("_iqr", F.col("q3") - F.col("q1")) \
        .withColumn("_lo", F.col("q1") - 1.5 * F.col("_iqr")) \
        .withColumn("_hi", F.col("q3") + 1.5 * F.col("_iqr"))
    joined = long.join(F.broadcast(fenced), ["column_name", "churn_group"])
    v = F.col("value")
    stats = joined.groupBy("column_name", "churn_group", "q1", "median", "q3").agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("lower_whisker"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("upper_whisker"),
        F.count_if((v < F.col("_lo")) | (v > F.col("_hi"))).alias("outliers"))
    return stats.select("column_name", "churn_group", "q1", "median", "q3", "lower_whisker",
                        "upper_whisker", "outliers")


def histogram(accounts: DataFrame, column: str, bins: int = 30) -> DataFrame:
    """Equal-width bin counts over [min, max]; the last bin is closed; a
    constant column puts everything in bin 1.  Empty bins are listed."""
    x = F.col(column).cast("double")
    stats = accounts.agg(F.min(x).alias("lo"), F.max(x).alias("hi"))
    lo, hi = stats.select("lo").scalar(), stats.select("hi").scalar()
    width = (hi - lo) / F.lit(bins)
    b = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((x - lo) / width).cast("int") + 1, F.lit(bins)))
    counts = (accounts.filter(x.isNotNull()).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("rows")))
    grid = accounts.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    edges = grid.select("bin", (lo + (F.col("bin") - 1) * width).alias("lower"),
                        (lo + F.col("bin") * width).alias("upper"))
    return (edges.join(counts, "bin", "left")
            .select("bin", "lower", "upper", F.coalesce("rows", F.lit(0)).alias("rows"))
            .filter(F.col("lower").isNotNull())
            .orderBy("bin"))


def kernel_density(accounts: DataFrame, column: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density with bandwidth ``s * n^(-1/5)`` (s the sample
    deviation) evaluated on an even grid from min to max.

    Values are first reduced to (value, multiplicity); each task then adds
    its values' kernels onto the whole grid with numpy and emits one partial
    sum per grid point, and a final aggregate adds the partials.  No pair of
    rows is ever materialised.
    """
    x = F.col(column).cast("double")
    st = accounts.agg(F.count(x).alias("n"), F.stddev_samp(x).alias("s"),
                      F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    spark = accounts.sparkSession
    out_schema = "point int, x double, density double"
    if st["n"] is None or st["n"] < 2 or not st["s"] or st["s"] == 0 or math.isnan(st["s"]):
        return spark.createDataFrame([], out_schema)
    n, lo, hi = int(st["n"]), float(st["lo"]), float(st["hi"])
    h = float(st["s"]) * n ** (-0.2)
    grid = np.linspace(lo, hi, points)

    distinct = accounts.filter(x.isNotNull()).groupBy(x.alias("v")).agg(F.count(F.lit(1)).alias("w"))

    def partial(batches):
        acc = np.zeros(points)
        for pdf in batches:
            v = pdf["v"].to_numpy(dtype=float)
            w = pdf["w"].to_numpy(dtype=float)
            for start in range(0, len(v), 4096):
                z = (grid[None, :] - v[start:start + 4096, None]) / h
                acc += (w[start:start + 4096, None] * np.exp(-0.5 * z * z)).sum(axis=0)
        yield pd.DataFrame({"point": np.arange(1, points + 1, dtype=np.int32), "part": acc})

    parts = distinct.mapInPandas(partial, "point int, part double")
    norm = 1.0 / (n * h * math.sqrt(2 * math.pi))
    sums = parts.groupBy("point").agg(F.sum("part").alias("_k"))
    return (sums.select("point", (F.lit(lo) + (F.col("point") - 1) * F.lit((hi - lo) / (points - 1))).alias("x"),
                        (F.col("_k") * F.lit(norm)).alias("density"))
            .orderBy("point"))


def label_crosstab(accounts: DataFrame, columns=None, label: str = "churn") -> DataFrame:
    """Share of each label within each value of each categorical column."""
    columns = list(columns or schema.CATEGORICAL_FEATURES)
    kv = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                             for c in columns]))
    long = (accounts.filter(F.col(label).isNotNull()).select(F.col(label).alias("churn"), kv.alias("_kv"))
            .select("_kv.column_name", "_kv.value", "churn").filter(F.col("value").isNotNull()))
    counts = long.groupBy("column_name", "value", "churn").agg(F.count(F.lit(1)).alias("_n"))
    per_value = Window.partitionBy("column_name", "value")
    return counts.select("column_name", "value", "churn",
                         (F.col("_n") / F.sum("_n").over(per_value)).alias("share"))


CORR_COLUMNS = ["senior_citizen", "tenure", "monthly_charges", "total_charges"]


def correlation_matrix(df: DataFrame, columns=None) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows;
    NULL with fewer than two rows or a zero variance."""
    columns = list(columns or CORR_COLUMNS)
    aggs, names = [], []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            xa, xb = F.col(a).cast("double"), F.col(b).cast("double")
            both = xa.isNotNull() & xb.isNotNull()
            xa, xb = F.when(both, xa), F.when(both, xb)
            aggs += [F.corr(xa, xb).alias(f"r{i}_{j}"), F.count(xa).alias(f"n{i}_{j}"),
                     F.var_pop(xa).alias(f"va{i}_{j}"), F.var_pop(xb).alias(f"vb{i}_{j}")]
            names.append((a, b, i, j))
    agg = df.agg(*aggs)
    rows = []
    for a, b, i, j in names:
        ok = (F.col(f"n{i}_{j}") >= 2) & (F.col(f"va{i}_{j}") > 0) & (F.col(f"vb{i}_{j}") > 0)
        r = F.when(ok & ~F.isnan(F.col(f"r{i}_{j}")), F.col(f"r{i}_{j}"))
        rows.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                             r.cast("double").alias("correlation")))
    return agg.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def dataset_summary(df: DataFrame) -> DataFrame:
    """Per column: position, type, NULL count, plus the table's row count."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                 *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    types = dict(df.dtypes)
    exprs = [[str(i + 1), f"'{types[c]}'", f"_n{i}"] for i, c in enumerate(cols)]
    stacked = agg.selectExpr("_rows", _stack(cols, exprs, ["column_name", "position", "data_type", "null_count"]))
    return stacked.select("column_name", F.col("position").cast("int"), "data_type", "null_count",
                          F.col("_rows").alias("rows")).orderBy("position")


def negative_audit(df: DataFrame, columns=None) -> DataFrame:
    """Values below zero per numeric column; a warning report, nothing removed."""
    numeric = [f.name for f in df.schema.fields
               if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.DecimalType, T.FloatType))]
    columns = list(columns or numeric)
    agg = df.agg(*[F.count_if(F.col(c) < 0).alias(f"_n{i}") for i, c in enumerate(columns)])
    stacked = agg.selectExpr(_stack(columns, [[f"_n{i}"] for i in range(len(columns))],
                                    ["column_name", "negative_values"]))
    return stacked.select("column_name", F.col("negative_values").cast("bigint"))
