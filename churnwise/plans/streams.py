"""Streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.functions.scorer import LinearScorer
from churnwise.session import job_output_dir
from churnwise.sources import tables as T
from churnwise.streaming import requests as RQ
from churnwise.streaming import traffic as TR


def request_scoring_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the request log as a stream into a result sink (unparseable
    bodies quarantined) and return the sink table."""
    scorer = LinearScorer.from_table(T.scorer_table(spark, base_dir))
    out = job_output_dir(spark, "request_scoring_stream")
    paths = RQ.StreamPaths(sink=f"{out}/results", quarantine=f"{out}/quarantine", checkpoint=f"{out}/checkpoints")
    source = RQ.file_source_path(T.table_path(base_dir, T.SCORE_REQUESTS))
    RQ.run_request_scoring(spark, source, scorer, paths)
    return spark.read.parquet(paths.sink).select(*RQ.RESULT_COLUMNS)


def scoring_traffic_monitor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, redeliveries, broken bodies, delay and mean churn probability of
    the scoring requests per hour and source."""
    scorer = LinearScorer.from_table(T.scorer_table(spark, base_dir))
    out = job_output_dir(spark, "scoring_traffic_monitor")
    source = RQ.file_source_path(T.table_path(base_dir, T.SCORE_REQUESTS))
    TR.log_deliveries(spark, source, scorer, f"{out}/deliveries", f"{out}/checkpoint")
    return TR.traffic_report(spark.read.parquet(f"{out}/deliveries"))
