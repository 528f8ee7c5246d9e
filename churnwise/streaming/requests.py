"""Continuous scoring of arriving scoring requests.

A Structured Streaming query reads request files as they land, drops
redelivered copies, parses each JSON body, applies the request defaults to
absent fields, scores with the linear scorer and appends one result per
request to a file sink.  Unparseable bodies go to a quarantine sink instead.

Redelivered copies are identical rows, so one row per request_id is kept.
There is no watermark: late requests are scored like any other, and the state
holds every request id.  Both sinks are file sinks with their own checkpoints, which makes a
stopped and restarted run write exactly what one uninterrupted run writes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnwise import schema
from churnwise.functions.measures import prediction_label, predicted_class, risk_band
from churnwise.functions.scorer import LinearScorer
from churnwise.functions.text import parse_double, strip_ws

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("payload", T.StringType()),
])

# Every body field read as text: JSON numbers keep their literal text, so a
# tenure sent as 12, 12.0 or "12" parses the same way afterwards.
BODY_SCHEMA = T.StructType([T.StructField(k, T.StringType()) for k in schema.REQUEST_DEFAULTS])
NUMERIC_FIELDS = {"tenure", "MonthlyCharges", "TotalCharges"}

RESULT_COLUMNS = ["request_id", "customer_id", "prediction", "prediction_label", "probability", "risk_level"]


def _field(parsed: Column, keys: Column, name: str) -> Column:
    """The body's value when the key is present (an explicit null stays NULL),
    else the request default."""
    default = schema.REQUEST_DEFAULTS[name]
    return F.when(F.array_contains(keys, F.lit(name)), parsed[name]).otherwise(F.lit(str(default)))


def request_inputs(parsed: Column, keys: Column) -> dict[str, Column]:
    """Scorer inputs (snake_case) from a parsed body."""
    out = {}
    for name in schema.REQUEST_DEFAULTS:
        snake = schema.RAW_TO_SNAKE[name]
        value = _field(parsed, keys, name)
        if name in NUMERIC_FIELDS:
            out[snake] = parse_double(value)
        elif name == "SeniorCitizen":
            out[snake] = parse_double(value).cast("int").cast("string")
        else:
            out[snake] = strip_ws(value)
    return out


def parse_requests(requests: DataFrame) -> DataFrame:
    """Add ``_keys`` (NULL for an unparseable body) and ``_body``."""
    return (requests.withColumn("_keys", F.json_object_keys("payload"))
            .withColumn("_body", F.from_json("payload", BODY_SCHEMA)))


def score_requests(parsed: DataFrame, scorer: LinearScorer) -> DataFrame:
    inputs = request_inputs(F.col("_body"), F.col("_keys"))
    p = scorer.probability(sources=inputs)
    return (parsed.filter(F.col("_keys").isNotNull())
            .withColumn("probability", p)
            .select("request_id", "customer_id", predicted_class("probability").alias("prediction"),
                    prediction_label("probability").alias("prediction_label"), "probability",
                    risk_band("probability").alias("risk_level")))


def deduplicated(requests: DataFrame) -> DataFrame:
    """Each request once.  There is no watermark, so a request in a late file is
    scored like any other; the state keeps every request id."""
    return requests.dropDuplicates(["request_id"])


@dataclass
class StreamPaths:
    sink: str
    quarantine: str
    checkpoint: str


def run_request_scoring(spark: SparkSession, source_path: str, scorer: LinearScorer, paths: StreamPaths,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    """Start (and, with ``available_now``, drain) the scoring and quarantine
    queries.  Returns the two started queries."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = parse_requests(deduplicated(reader.parquet(source_path)))
    results = score_requests(stream, scorer)
    bad = stream.filter(F.col("_keys").isNull()).select("request_id", "received_at", "customer_id",
                                                         "source", "payload")
    queries = []
    for df, out, name in [(results, paths.sink, "results"), (bad, paths.quarantine, "quarantine")]:
        writer = (df.writeStream.format("parquet").outputMode("append")
                  .option("checkpointLocation", f"{paths.checkpoint}/{name}"))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        queries.append(writer.start(out))
    if available_now:
        for q in queries:
            q.awaitTermination()
    return queries


def file_source_path(table_path: str) -> str:
    """A stream source path for a table stored as one file or a folder: a
    single file is addressed by a one-name glob, since a file stream reads
    folders."""
    head, _, tail = table_path.rstrip("/").rpartition("/")
    return f"{head}/{{{tail}}}"
