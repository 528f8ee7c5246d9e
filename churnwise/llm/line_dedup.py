"""Removal of repeated lines, or runs of lines, by winnowing, in DataFrame operations only.

Two documents that share ``min_lines`` consecutive lines also share the line
that a sliding window of that length selects as its minimum, so only selected
lines are compared across documents.  Around each selected line that occurs
more than once, the windows that reach over its neighbours on both sides are
compared in full; every window that is not the first of its kind is deleted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LINES = 1
WHITE_SPACE = " \t\r\v\f"


def hashed_lines(lines: Column) -> Column:
    """(position, hash) of every non-blank line, compared without outer white space."""
    pairs = F.transform(lines, lambda line, at: F.struct(
        at.alias("at"), F.xxhash64(F.btrim(line, F.lit(WHITE_SPACE))).alias("hash")))
    return F.filter(pairs, lambda pair: pair["hash"] != F.xxhash64(F.lit("")))


def _selected(hashes: Column, size: int) -> Column:
    """Positions (from 1) of the last smallest hash of each window of ``size`` lines."""
    def lowest(start: Column) -> Column:
        window = F.reverse(F.slice(hashes, start, size))
        return start + F.lit(size) - F.array_position(window, F.array_min(window)).cast("int")

    starts = F.when(F.size(hashes) >= size, F.sequence(F.lit(1), F.size(hashes) - (size - 1)))
    return F.array_distinct(F.transform(starts, lowest))


def repeated_lines(docs: DataFrame, min_lines: int = MIN_LINES) -> DataFrame:
    """doc_id and ``removed``, the positions of the lines to delete.

    ``docs`` has ``doc_id`` and ``hashed``, the result of ``hashed_lines``.  A
    window of ``min_lines`` lines is deleted when the same lines occur at a
    smaller (doc_id, position).
    """
    reach = min_lines - 1
    marks = (
        docs.withColumn("hashes", F.transform("hashed", lambda pair: pair["hash"]))
        .select("doc_id", "hashed", "hashes", F.explode(_selected(F.col("hashes"), min_lines)).alias("at"))
        .select("doc_id", F.element_at("hashes", F.col("at")).alias("mark"), F.expr(
            f"slice(hashed, greatest(at - {reach}, 1), at + {reach} - greatest(at - {reach}, 1) + 1)").alias("around"))
    )
    common = marks.groupBy("mark").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("mark")
    windows = (
        marks.join(common, "mark", "left_semi")
        .select("doc_id", "around", F.explode(F.expr(f"sequence(1, size(around) - {reach})")).alias("start"))
        .select("doc_id", F.slice("around", F.col("start"), min_lines).alias("lines"))
        .select("doc_id", F.transform("lines", lambda pair: pair["at"]).alias("span"),
                F.transform("lines", lambda pair: pair["hash"]).alias("run"))
    )
    firsts = windows.groupBy("run").agg(F.min(F.struct("doc_id", "span")).alias("first")).select("first.*")
    return (
        windows.select("doc_id", "span").join(firsts, ["doc_id", "span"], "left_anti")
        .groupBy("doc_id").agg(F.collect_set("span").alias("spans"))
        .select("doc_id", F.array_distinct(F.flatten("spans")).alias("removed"))
    )


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          min_lines: int = MIN_LINES) -> DataFrame:
    """One row per document: doc_id, n_lines, n_removed, text without the repeated runs.

    Lines end at a line feed; blank lines never match and always stay.  The
    occurrence with the smallest (id, position) stays, so repeats inside one
    document go too; a run may overlap the earlier one it repeats.  A null
    text stays null, a row without an id stays as it is, and rows that repeat
    an id are treated as one document.  Other input columns are ignored.  Lines
    are compared by 64-bit hash, runs by the hashes of all their lines.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.split(F.col(text_col), "\n").alias("lines"))
    removed = repeated_lines(
        rows.where("doc_id is not null").select("doc_id", hashed_lines(F.col("lines")).alias("hashed")), min_lines)
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("removed"))
    return rows.join(removed, "doc_id", "left").select(
        "doc_id", F.greatest(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.greatest(F.size("removed"), F.lit(0)).cast("long").alias("n_removed"),
        F.array_join(F.when(F.col("removed").isNull(), F.col("lines")).otherwise(
            F.transform(kept, lambda at: F.get("lines", at))), "\n").alias("text"))
