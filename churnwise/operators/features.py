"""Derived features and the fitted feature transformer.

``FeatureEncoder`` is a Spark ML Estimator: ``fit`` learns medians, modes,
category vocabularies, means and deviations from the training rows with two
aggregates (the only state that reaches the driver is that small summary) and
the fitted model applies them as plain column expressions, so encoding stays
inside whole-stage code generation.  Fitted state lives in a Param, so the
model saves and loads with the standard ML writers, alone or inside a
``PipelineModel``.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise import schema
from churnwise.functions.text import strip_ws

MAX_VOCABULARY = 10_000


def engineered_features(accounts: DataFrame) -> DataFrame:
    """Tenure bucket, charge per tenure month and number of subscribed services."""
    t = F.col("tenure")
    bucket = (F.when((t > 0) & (t <= 12), F.lit("0-1yr"))
              .when((t > 12) & (t <= 24), F.lit("1-2yr"))
              .when((t > 24) & (t <= 48), F.lit("2-4yr"))
              .when((t > 48) & (t <= 72), F.lit("4+yr")))
    per_month = F.try_divide(F.col("monthly_charges").cast("double"), (t + 1).cast("double"))
    services = ["phone_service", "online_security", "online_backup", "device_protection",
                "tech_support", "streaming_tv", "streaming_movies"]
    count = sum((F.when(F.col(c) == "Yes", 1).otherwise(0) for c in services), F.lit(0))
    return accounts.select("customer_id", bucket.alias("tenure_bucket"),
                           per_month.alias("charge_per_tenure"), count.cast("int").alias("service_count"))


LABEL_ENCODE_COLUMNS = [
    "partner", "dependents", "phone_service", "multiple_lines", *schema.ADDON_COLUMNS,
    "paperless_billing", "churn", "gender",
]


def label_encode(accounts: DataFrame, columns=None, key: str = "customer_id") -> DataFrame:
    """Codes 0..k-1 by sorted distinct non-NULL value per column; long form."""
    columns = list(columns or LABEL_ENCODE_COLUMNS)
    vocab_row = accounts.agg(*[F.array_sort(F.collect_set(c)).alias(c) for c in columns]).first()
    pairs = []
    for c in columns:
        vocab = list(vocab_row[c] or [])
        if len(vocab) > MAX_VOCABULARY:
            raise ValueError(f"{c}: {len(vocab)} distinct values is too many to encode")
        code = (F.array_position(F.array(*[F.lit(v) for v in vocab]), F.col(c)) - 1) if vocab else F.lit(None)
        pairs.append(F.struct(F.lit(c).alias("column_name"),
                              F.when(F.col(c).isNotNull(), code).cast("int").alias("code")))
    return (accounts.select(key, F.explode(F.array(*pairs)).alias("_p"))
            .select(key, "_p.column_name", "_p.code"))


def categorical_text(c: str) -> Column:
    """Categorical input as trimmed text (the senior flag is encoded as 0/1 text)."""
    return strip_ws(F.col(c).cast("string"))


class _EncoderParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric input columns",
                        typeConverter=TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical input columns",
                            typeConverter=TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "array<double> output column",
                      typeConverter=TypeConverters.toString)
    vectorCol = Param(Params._dummy(), "vectorCol", "optional ML vector output column",
                      typeConverter=TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(numericCols=list(schema.NUMERIC_FEATURES),
                         categoricalCols=list(schema.CATEGORICAL_FEATURES),
                         outputCol="features", vectorCol="")


class FeatureEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Median-impute and standardise numerics (population deviation, 0 taken
    as 1); mode-impute (ties: smallest value) and one-hot categoricals, one
    indicator per sorted training category, unseen values all zeros.
    Numerics come first, then each column's indicators."""

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, outputCol=None, vectorCol=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "FeatureEncoderModel":
        num = self.getOrDefault("numericCols")
        cat = self.getOrDefault("categoricalCols")
        first = df.agg(
            *[F.median(F.col(c).cast("double")).alias(f"med_{i}") for i, c in enumerate(num)],
            *[F.mode(categorical_text(c), deterministic=True).alias(f"mode_{j}") for j, c in enumerate(cat)],
            *[F.array_sort(F.collect_set(categorical_text(c))).alias(f"voc_{j}") for j, c in enumerate(cat)],
        ).first()
        medians = [first[f"med_{i}"] for i in range(len(num))]
        filled = [F.coalesce(F.col(c).cast("double"), F.lit(m)) for c, m in zip(num, medians)]
        second = df.agg(*[F.avg(x).alias(f"mean_{i}") for i, x in enumerate(filled)],
                        *[F.stddev_pop(x).alias(f"sd_{i}") for i, x in enumerate(filled)]).first()
        vocab = []
        for j, c in enumerate(cat):
            values = list(first[f"voc_{j}"] or [])
            if len(values) > MAX_VOCABULARY:
                raise ValueError(f"{c}: {len(values)} categories is too many to one-hot encode")
            vocab.append(values)
        state = {
            "numeric": [{"column": c, "median": medians[i], "mean": second[f"mean_{i}"],
                         "sd": second[f"sd_{i}"]} for i, c in enumerate(num)],
            "categorical": [{"column": c, "mode": first[f"mode_{j}"], "categories": vocab[j]}
                            for j, c in enumerate(cat)],
        }
        model = FeatureEncoderModel(state=json.dumps(state), outputCol=self.getOrDefault("outputCol"),
                                    vectorCol=self.getOrDefault("vectorCol"))
        return self._copyValues(model)


class FeatureEncoderModel(Model, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted ``FeatureEncoder``; its state is a JSON Param."""

    state = Param(Params._dummy(), "state", "fitted state as JSON", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, *, state=None, outputCol=None, vectorCol=None, numericCols=None, categoricalCols=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    @property
    def fitted(self) -> dict:
        return json.loads(self.getOrDefault("state"))

    def feature_names(self) -> list[str]:
        st = self.fitted
        names = [f"numeric__{n['column']}" for n in st["numeric"]]
        for c in st["categorical"]:
            names += [f"categorical__{c['column']}_{v}" for v in c["categories"]]
        return names

    def feature_columns(self) -> list[Column]:
        st = self.fitted
        cols = []
        for n in st["numeric"]:
            median = n["median"]
            x = F.col(n["column"]).cast("double")
            x = F.coalesce(x, F.lit(median)) if median is not None else x
            sd = n["sd"] if n["sd"] else 1.0
            mean = n["mean"] if n["mean"] is not None else 0.0
            cols.append((x - F.lit(mean)) / F.lit(sd))
        for c in st["categorical"]:
            v = categorical_text(c["column"])
            if c["mode"] is not None:
                v = F.coalesce(v, F.lit(c["mode"]))
            cols += [F.when(v == F.lit(cat), F.lit(1.0)).otherwise(F.lit(0.0)) for cat in c["categories"]]
        return cols

    def _transform(self, df: DataFrame) -> DataFrame:
        arr = F.array(*self.feature_columns())
        out = df.withColumn(self.getOrDefault("outputCol"), arr)
        vec = self.getOrDefault("vectorCol")
        if vec:
            out = out.withColumn(vec, array_to_vector(F.col(self.getOrDefault("outputCol"))))
        return out


# Columns encoded without their first category by the reduced one-hot encoding,
# with the value that stands for NULL (None: NULL is a category, the last one).
DROP_FIRST_COLUMNS = {"gender": None, "internet_service": "No", "contract": None, "payment_method": None}


def one_hot_drop_first(accounts: DataFrame, columns: dict | None = None) -> tuple[DataFrame, list[str]]:
    """Indicators of each column's categories except the first (the reference
    level), a full-rank encoding for linear models, and the indicators' names.

    Categories are the distinct trimmed values of the whole table in code point
    order; case matters and blank text is a value.
    """
    columns = dict(DROP_FIRST_COLUMNS if columns is None else columns)
    texts = {c: categorical_text(c) if fill is None else F.coalesce(categorical_text(c), F.lit(fill))
             for c, fill in columns.items()}
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column"), t.alias("value")) for c, t in texts.items()]))
    found = accounts.select(pairs.alias("p")).select("p.*").distinct().limit(MAX_VOCABULARY + 1).collect()
    if len(found) > MAX_VOCABULARY:
        raise ValueError(f"over {MAX_VOCABULARY} categories are too many to one-hot encode")
    names, indicators = [], []
    for c, text in texts.items():
        values = sorted((r["value"] for r in found if r["column"] == c), key=lambda v: (v is None, v or ""))
        for v in values[1:]:
            names.append(f"{c}_{'NULL' if v is None else v}")
            indicators.append(F.when(text.eqNullSafe(F.lit(v)), F.lit(1.0)).otherwise(F.lit(0.0)))
    features = F.array(*indicators).cast("array<double>")
    return accounts.select("customer_id", features.alias("features")), names


def fit_minmax(df: DataFrame, col: str, size: int) -> list[list]:
    """Per-slot min and max of an array<double> column (one aggregate, a row per slot)."""
    found = {r["slot"]: r for r in df.select(F.posexplode(col).alias("slot", "value")).groupBy("slot")
             .agg(F.min("value").alias("low"), F.max("value").alias("high")).where(F.col("slot") < size).collect()}
    return [[found[i][side] if i in found else None for i in range(size)] for side in ("low", "high")]


def minmax_scale(df: DataFrame, col: str, lows: list, highs: list, out_col: str | None = None) -> DataFrame:
    """(x - min) / (max - min) per slot; a range of 0 counts as 1. Values outside
    the fitted range are not clipped."""
    parts = []
    for i, (lo, hi) in enumerate(zip(lows, highs)):
        x = F.col(col)[i]
        if lo is None:
            parts.append(F.lit(0.0))
        else:
            parts.append((x - F.lit(lo)) / F.lit((hi - lo) or 1.0))
    return df.withColumn(out_col or col, F.array(*parts))
