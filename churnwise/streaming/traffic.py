"""Watching the scoring service: volume, redeliveries, broken bodies, delay and
mean churn probability per hour and source.

A streaming query without state appends one small row per delivery to a file
sink, which a stopped and restarted run continues exactly.  The report is an
aggregate over that sink, so the order and grouping of arriving files, and
requests that arrive late, make no difference to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.functions.scorer import LinearScorer
from churnwise.streaming.requests import REQUEST_SCHEMA, parse_requests, request_inputs


def log_deliveries(spark: SparkSession, source_path: str, scorer: LinearScorer, sink: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> None:
    """Append every delivery that has arrived since the last run to ``sink``."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    probability = scorer.probability(sources=request_inputs(F.col("_body"), F.col("_keys")))
    parsed = F.col("_keys").isNotNull()
    deliveries = parse_requests(reader.parquet(source_path)).select(
        "request_id", "received_at", "sent_at", "source", parsed.alias("parsed"),
        F.when(parsed, probability).alias("probability"))
    (deliveries.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start(sink).awaitTermination())


def traffic_report(deliveries: DataFrame) -> DataFrame:
    """One row per full UTC hour of arrival and source. Copies of a request are
    equal, so they fall into the same row and count once, plus as redeliveries."""
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    delay = (F.unix_micros("received_at") - F.unix_micros("sent_at")) / 1e6
    once = deliveries.groupBy(hour.alias("hour"), "source", "request_id").agg(
        F.count(F.lit(1)).alias("rows"), F.every("parsed").alias("parsed"),
        F.max("probability").alias("probability"), F.max(delay).alias("delay"))
    return once.groupBy("hour", "source").agg(
        F.count(F.lit(1)).alias("requests"), (F.sum("rows") - F.count(F.lit(1))).alias("redeliveries"),
        F.count_if(~F.col("parsed")).alias("unparseable"), F.avg("probability").alias("avg_probability"),
        F.max("delay").alias("max_delay_seconds"))
