"""Combinations of account attributes where churn concentrates.

Only conditions (attribute=value) that hold for the wanted share of accounts can
be part of a large enough segment. With a share of 1% there are at most 100 of
them per attribute and, as an account lies in 833 segments of up to three
conditions, at most 83,300 segments, however many accounts there are. So each
account is turned into the numbers of its conditions. Accounts that share them all
are counted first and dealt out to all tasks; then their segments,
as packed numbers, are added up before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise import schema
from churnwise.functions.text import no_service_as_no, strip_ws
from churnwise.operators.reports import tenure_group

BASE = 1 << 16  # a packed segment holds up to three condition numbers of 16 bits

# All sets of one to three of an account's ascending condition numbers.
_SEGMENTS = f"""flatten(transform(codes, (a, i) -> concat(array(a), flatten(transform(
    slice(codes, i + 2, size(codes)), (b, j) -> concat(array(a * {BASE} + b), transform(
    slice(codes, i + j + 3, size(codes)), c -> (a * {BASE} + b) * {BASE} + c)))))))"""
# What is left of a segment (a, b, c; a missing condition is 0) without one or more of its conditions.
_SMALLER = f"""array_remove(array_distinct(array(
    0L, a, b, c, a * {BASE} + b, a * {BASE} + c, b * {BASE} + c)), segment)"""


def churn_hotspots(accounts: DataFrame, percent: int = 1) -> DataFrame:
    """Segments of one to three conditions that hold at least ``percent`` of the
    labelled accounts and churn more than every segment left by dropping
    conditions, all accounts included. NULL meets no condition."""
    texts = {c: no_service_as_no(strip_ws(F.col(c).cast("string"))) for c in schema.CATEGORICAL_FEATURES}
    texts["tenure_group"] = tenure_group()
    names = sorted(texts)
    labelled = accounts.filter(F.col("churn").isin("Yes", "No")).select(
        (F.col("churn") == "Yes").alias("churned"), *[texts[c].alias(c) for c in names])
    total = labelled.count()
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in names]))
    frequent = (labelled.select(pairs.alias("p")).select("p.*").filter(F.col("value").isNotNull())
                .groupBy("name", "value").count().filter(F.col("count") * 100 >= percent * total)
                .orderBy("name", "value").collect())
    numbers = {(r["name"], r["value"]): i for i, r in enumerate(frequent, 1)}

    def number(name: str):
        known = [x for (n, v), i in numbers.items() if n == name for x in (F.lit(v), F.lit(i).cast("long"))]
        return F.create_map(*known)[F.col(name)] if known else F.lit(None).cast("long")

    counts = [F.count(F.lit(1)).alias("accounts"), F.count_if("churned").alias("churned")]
    alike = (labelled.select("churned", F.array_compact(F.array(*[number(c) for c in names])).alias("codes"))
             .groupBy("codes").agg(*counts)
             # Small rows with much work each: left alone, they would be merged into few tasks.
             .repartition(4 * accounts.sparkSession.sparkContext.defaultParallelism))
    segments = (alike.select("accounts", "churned", F.explode(F.expr(_SEGMENTS)).alias("segment")).groupBy("segment")
                .agg(F.sum("accounts").alias("accounts"), F.sum("churned").alias("churned"))
                .filter(F.col("accounts") * 100 >= percent * total))
    everyone = labelled.agg(*counts).select(F.lit(0).cast("long").alias("segment"), "accounts", "churned")
    first = F.shiftright("segment", 32)
    second = F.shiftright("segment", 16) % BASE
    # Shorter segments leave the upper places empty.
    smaller = segments.select("*", first.alias("a"), second.alias("b"), (F.col("segment") % BASE).alias("c")) \
        .select("segment", "accounts", "churned", F.explode(F.expr(_SMALLER)).alias("part"))
    parts = segments.unionByName(everyone).select(
        F.col("segment").alias("part"), F.col("accounts").alias("part_accounts"), F.col("churned").alias("part_churned"))

    def exact(column: str):
        return F.col(column).cast("decimal(19,0)")

    above = exact("churned") * exact("part_accounts") > exact("part_churned") * exact("accounts")
    hot = (smaller.join(parts, "part").groupBy("segment", "accounts", "churned")
           .agg(F.every(above).alias("hot"),
                F.max(F.when(F.col("part") == 0, F.col("part_churned") / F.col("part_accounts"))).alias("overall"))
           .filter("hot"))
    written = F.array(*[F.lit(f"{n}={v}") for n, v in numbers] or [F.lit("")])
    codes = F.filter(F.array(first, second, F.col("segment") % BASE), lambda x: x > 0)
    rate = F.col("churned") / F.col("accounts")
    return hot.select(
        F.array_join(F.transform(codes, lambda x: F.element_at(written, x.cast("int"))), "; ").alias("conditions"),
        "accounts", "churned", rate.alias("churn_rate"), (rate / F.col("overall")).alias("lift"))
