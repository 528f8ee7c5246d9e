"""Text cleanup against Python's own rules."""

import sys

from pyspark.sql import functions as F

from churnwise.functions.text import strip_ws


def test_strip_removes_what_python_strips(spark):
    points = [i for i in range(1, sys.maxunicode + 1, 1) if chr(i).isspace() or i < 0x3100]
    texts = [f"{chr(i)} a{chr(i)}b \t{chr(i)}" for i in points] + ["", " 　\t", None]
    rows = spark.createDataFrame([(t, t.strip() if t is not None else None) for t in texts], "text string, want string")
    assert rows.where(~strip_ws("text").eqNullSafe(F.col("want"))).count() == 0
    plan = rows.select(strip_ws("text"))._jdf.queryExecution().executedPlan().toString()
    assert "regexp" not in plan  # a pattern costs far more per value
