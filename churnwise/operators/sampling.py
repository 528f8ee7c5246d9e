"""Seeded splits, folds, samples and class weights.

Every draw is a seeded 64-bit hash of the row's content, so membership repeats
for the same seed and does not depend on partitioning or file layout.

Exact counts need a rank within each class.  A window partitioned by a binary
label would put half the table in one task, so ranks are built in two levels:
rows fall into 65,536 hash buckets per class (the top bits of the hash, which
keep the hash order); bucket sizes are counted by an aggregate, turned into
offsets over that small table, and broadcast; a window then ranks rows only
inside their own bucket.  Offset plus in-bucket rank is the exact class rank.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnwise import schema

BUCKET_BITS = 16
MAX_CLASSES = 64


def seeded_hash(seed: int, cols) -> Column:
    return F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])


def _content_columns(df: DataFrame, exclude=()) -> list[str]:
    return [c for c in df.columns if c not in exclude]


def class_ranks(df: DataFrame, label: str | None, seed: int = schema.DEFAULT_SEED,
                order_cols=None) -> tuple[DataFrame, dict]:
    """Add ``_rank`` (0-based position within the row's class in seeded hash
    order).  Returns the ranked frame and the class sizes.

    ``label=None`` ranks the whole table as one class.
    """
    order_cols = list(order_cols or _content_columns(df))
    cls = F.col(label) if label else F.lit(0)
    keyed = (df.withColumn("_cls", cls)
               .withColumn("_h", seeded_hash(seed, order_cols))
               .withColumn("_b", F.shiftright(F.col("_h"), 64 - BUCKET_BITS)))
    # At most classes x 2^16 small rows, reused by the size count and the offsets.
    bucket_sizes = keyed.groupBy("_cls", "_b").agg(F.count(F.lit(1)).alias("_n")).cache()
    # Offsets: bounded by classes x 2^16 rows; the window runs over that table.
    before = Window.partitionBy("_cls").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = bucket_sizes.select("_cls", "_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    class_sizes = {r["_cls"]: r["n"] for r in
                   bucket_sizes.groupBy("_cls").agg(F.sum("_n").alias("n")).collect()}
    if len(class_sizes) > MAX_CLASSES:
        raise ValueError(f"too many classes for a stratified rank: {len(class_sizes)}")
    in_bucket = Window.partitionBy("_cls", "_b").orderBy("_h", *order_cols)
    ranked = (keyed.withColumn("_rn", F.row_number().over(in_bucket) - 1)
              .join(F.broadcast(offsets), ["_cls", "_b"])
              .withColumn("_rank", F.col("_off") + F.col("_rn"))
              .drop("_h", "_b", "_rn", "_off"))
    return ranked, class_sizes


def test_quotas(class_sizes: dict, test_fraction: float = 0.2) -> dict:
    """Test rows per class: ceil(fraction * n) in all; each class gets the
    floor of its share, leftovers go to the largest fractional remainders,
    ties to the larger class."""
    n = sum(class_sizes.values())
    if n == 0:
        return {}
    total = math.ceil(round(test_fraction * n, 9))
    shares = {c: total * k / n for c, k in class_sizes.items()}
    quota = {c: int(math.floor(s)) for c, s in shares.items()}
    left = total - sum(quota.values())
    order = sorted(class_sizes, key=lambda c: (-(shares[c] - quota[c]), -class_sizes[c], str(c)))
    for c in order[:left]:
        quota[c] += 1
    return quota


def _lookup(mapping: dict, key: Column, default=None) -> Column:
    expr = None
    for k, v in mapping.items():
        cond = key == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def stratified_split(df: DataFrame, label: str, test_fraction: float = 0.2,
                     seed: int = schema.DEFAULT_SEED, order_cols=None) -> DataFrame:
    """Add ``split`` ('train'/'test') keeping class shares, with exactly
    ceil(fraction * n) test rows under the largest-remainder quota."""
    ranked, sizes = class_ranks(df, label, seed, order_cols)
    quota = test_quotas(sizes, test_fraction)
    is_test = F.col("_rank") < _lookup(quota, F.col("_cls"), 0)
    return ranked.withColumn("split", F.when(is_test, F.lit("test")).otherwise(F.lit("train"))) \
        .drop("_rank", "_cls")


def random_split(df: DataFrame, test_fraction: float = 0.2, seed: int = schema.DEFAULT_SEED,
                 order_cols=None) -> DataFrame:
    """Unstratified split with exactly ceil(fraction * n) test rows."""
    ranked, sizes = class_ranks(df, None, seed, order_cols)
    n = sum(sizes.values())
    n_test = math.ceil(round(test_fraction * n, 9))
    return ranked.withColumn("split", F.when(F.col("_rank") < n_test, F.lit("test"))
                             .otherwise(F.lit("train"))).drop("_rank", "_cls")


def stratified_folds(df: DataFrame, label: str, k: int = 5, seed: int = schema.DEFAULT_SEED,
                     order_cols=None) -> DataFrame:
    """Add ``fold`` in 0..k-1: consecutive class ranks deal rows round-robin,
    so fold sizes within a class differ by at most one."""
    ranked, _ = class_ranks(df, label, seed, order_cols)
    return ranked.withColumn("fold", (F.col("_rank") % F.lit(k)).cast("int")).drop("_rank", "_cls")


def class_weights(df: DataFrame, label: str = "label", weight_col: str = "weight") -> DataFrame:
    """Balanced row weights n / (classes * n_class); every class then carries
    the same total weight."""
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    if len(counts) > MAX_CLASSES:
        raise ValueError("too many classes for balanced weights")
    n, k = sum(counts.values()), len(counts)
    weights = {c: n / (k * m) for c, m in counts.items()}
    return df.withColumn(weight_col, _lookup(weights, F.col(label), None).cast("double"))


def seeded_sample(df: DataFrame, size: int = 200, seed: int = schema.DEFAULT_SEED,
                  key: str | None = "customer_id") -> DataFrame:
    """Exactly min(size, rows) rows without replacement: the smallest seeded
    hashes of the key (of the whole row when ``key`` is None or absent).
    Planned as a per-task top-k followed by a small merge."""
    cols = df.columns
    order = [key] if key in cols else cols
    return df.withColumn("_h", seeded_hash(seed, order)).orderBy("_h", *order).limit(size).drop("_h")
