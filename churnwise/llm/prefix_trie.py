"""The trie of conversation beginnings, with totals of every subtree.

Conversations that begin with the same turns share the nodes of those turns.
Subtree totals come from parallel tree contraction.  Each round rakes all leaves
into their parents and compresses unary chains by splicing out nodes that do not
touch each other, so that long chains halve.  The spliced nodes are expanded
again at the end, each from the node that took its place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from churnwise.session import scratch_dir

WORD = r"[^\x20\x09-\x0D]+"
# Turns, and ids of conversations, that are put in order together.
SPAN = 4096
FIRST_BUCKET = -(2**62)


def _earlier() -> WindowSpec:
    """The buckets of a conversation before the current one."""
    return Window.partitionBy("conv_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)


def stored(frame: DataFrame, folder: str) -> DataFrame:
    """The rows as a table in shared storage, so that no later step computes them again."""
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def number_turns(turns: DataFrame, *ties: str) -> DataFrame:
    """Adds ``position``, a turn's place in its conversation from 1, and ``n_turns``.

    Turns follow their number, null first, and then the columns ``ties``.  A long
    conversation is ordered in parts of ``SPAN`` turn numbers.
    """
    rows = turns.withColumn("bucket", F.coalesce(F.expr(f"turn div {SPAN}"), F.lit(FIRST_BUCKET)))
    sizes = rows.groupBy("conv_id", "bucket").agg(F.count(F.lit(1)).alias("n")).select(
        "conv_id", "bucket", F.coalesce(F.sum("n").over(_earlier()), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy("conv_id")).alias("n_turns"))
    inside = F.row_number().over(Window.partitionBy("conv_id", "bucket").orderBy(F.asc_nulls_first("turn"), *ties))
    return rows.withColumn("position", inside).join(sizes, ["conv_id", "bucket"]).withColumn(
        "position", F.col("position") + F.col("before")).drop("bucket", "before")


def _beginnings(turns: DataFrame) -> DataFrame:
    """Every turn with its depth and the marks of the beginning that ends in it and of the one before.

    The mark (x, y) of a beginning combines 128-bit hashes of its turns and their places.
    """
    hashed = turns.select(
        "conv_id", "turn", F.xxhash64("role", "text").alias("a"), F.xxhash64("text", F.lit(1), "role").alias("b"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    placed = number_turns(hashed, "a", "b").select(
        "conv_id", F.col("position").alias("depth"), "n_turns", "words", F.expr(f"position div {SPAN}").alias("bucket"),
        F.xxhash64("position", "a", "b").alias("own_x"), F.xxhash64("b", "position", "a").alias("own_y"))
    so_far = Window.partitionBy("conv_id", "bucket").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    earlier = placed.groupBy("conv_id", "bucket").agg(*(F.bit_xor(f"own_{c}").alias(c) for c in "xy")).select(
        "conv_id", "bucket", *(F.coalesce(F.bit_xor(c).over(_earlier()), F.lit(0)).alias(f"before_{c}") for c in "xy"))
    return placed.withColumns({c: F.bit_xor(f"own_{c}").over(so_far) for c in "xy"}).join(earlier, ["conv_id", "bucket"]).select(
        "conv_id", "depth", "words", (F.col("depth") == F.col("n_turns")).alias("ends"),
        *(F.col(c).bitwiseXOR(F.col(f"before_{c}")).alias(c) for c in "xy"),
        *(F.col(c).bitwiseXOR(F.col(f"before_{c}")).bitwiseXOR(F.col(f"own_{c}")).alias(f"up_{c}") for c in "xy"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each mark, whose rows follow each other in order."""
    mark, digest = None, None
    for batch in batches:
        done = []
        for x, y, ids in zip(*(batch.column(c).to_pylist() for c in ("x", "y", "ids"))):
            if (x, y) == mark:
                digest.update(b"," + ids.encode())
            else:
                done += [(*mark, digest.hexdigest())] if mark else []
                mark, digest = (x, y), hashlib.sha256(ids.encode())
        yield _digest_rows(done)
    yield _digest_rows([(*mark, digest.hexdigest())] if mark else [])


def _digest_rows(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    kinds = {"x": pa.int64(), "y": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], names=[*kinds])


def _ends(members: DataFrame) -> DataFrame:
    """Digest of the ids of the conversations that end in each node."""
    parts = members.where("ends").groupBy("x", "y", F.expr(f"conv_id div {SPAN}").alias("part")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids"))
    return parts.repartition("x", "y").sortWithinPartitions("x", "y", "part").select("x", "y", "ids").mapInArrow(
        _digests, "x long, y long, ends_sha256 string")


def subtree_totals(tree: DataFrame, measures: list[str], folder: str) -> DataFrame:
    """node and, for every measure, its sum over the node's subtree.

    ``tree`` has ``node``, ``parent`` (null at a root), ``depth``, ``n_children``
    and the measures as whole numbers.  ``folder`` takes the table of each round.
    """
    def plus(column: str) -> Column:
        return F.col(column) + F.col(f"more_{column}")

    # ``more_`` columns: what a node hands to its parent beyond its own total,
    # for the nodes that were spliced out between the two.
    alive = stored(tree.select("node", "parent", "depth", "n_children", *measures,
                               *(F.lit(0).cast("long").alias(f"more_{m}") for m in measures)), f"{folder}/tree0")
    bits = (alive.agg(F.max("depth")).first()[0] or 0).bit_length() or 1
    leaf, removed, round_ = F.col("n_children") == 0, [], 0
    while True:
        removed.append(alive.where(leaf).select("node", F.lit(None).cast(alive.schema["node"].dataType).alias("next"), *measures))
        children = alive.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
            F.count_if(~leaf).alias("left"), *(F.sum(F.when(leaf, plus(m)).otherwise(0)).alias(f"raked_{m}") for m in measures),
            F.max(F.when(~leaf, F.struct("node", "depth", *(f"more_{m}" for m in measures)))).alias("child"))
        # In a chain, a node goes when a bit of its depth is set that its child lacks.
        bit = round_ % bits
        spliced = F.expr(f"left = 1 and parent is not null and getbit(depth, {bit}) = 1 and getbit(child.depth, {bit}) = 0")
        inner = stored(
            alive.where(~leaf).join(children, "node")
            .withColumns({m: F.col(m) + F.col(f"raked_{m}") for m in measures}).withColumn("child", F.when(spliced, F.col("child")))
            .select("node", "parent", "depth", F.col("left").alias("n_children"), "child", *measures,
                    *(f"more_{m}" for m in measures)), f"{folder}/inner{round_}")
        gone = inner.where("child is not null")
        removed.append(gone.select("node", F.col("child.node").alias("next"), *(
            (F.col(m) + F.col(f"child.more_{m}")).alias(m) for m in measures)))
        moved = gone.select(F.col("child.node").alias("node"), F.col("parent").alias("new_parent"), *(
            plus(m).alias(f"gone_{m}") for m in measures))
        round_ += 1
        alive = stored(inner.where("child is null").join(moved, "node", "left").select(
            "node", F.coalesce("new_parent", "parent").alias("parent"), "depth", "n_children", *measures,
            *((F.col(f"more_{m}") + F.coalesce(f"gone_{m}", F.lit(0))).alias(f"more_{m}") for m in measures)),
            f"{folder}/tree{round_}")
        if alive.isEmpty():
            break

    totals = removed[0]
    for more in removed[1:]:
        totals = totals.unionByName(more)
    final, rest = totals.where("next is null"), totals.where("next is not null")
    # A node's successor left in a later round, so doubling the steps reaches the end.
    for step in range(round_.bit_length()):
        both = final.unionByName(rest).select(
            F.col("node").alias("next"), F.col("next").alias("after"), *(F.col(m).alias(f"next_{m}") for m in measures))
        rest = stored(rest.join(both, "next", "left").select(
            "node", F.col("after").alias("next"),
            *((F.col(m) + F.coalesce(f"next_{m}", F.lit(0))).alias(m) for m in measures)), f"{folder}/expanded{step}")
    return final.unionByName(rest).drop("next")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of a conversation, the empty one (depth 0) included.

    ``turns`` has conv_id, turn, role and text; a null role or text counts as
    empty.  Turns follow their number, null first; turns that share one follow a
    hash of their content.  ``conversations`` may name further conv_ids, which
    have no turns.  Rows without a conv_id belong to no conversation and are left
    out; no conversations give no rows; other columns are ignored.

    Columns: conv_id (the smallest that begins so), depth, parent_conv_id, n_convs
    (conversations that begin so), n_children, n_leaves (childless nodes in the
    subtree), saved_tokens (words that need no second computation when shared
    beginnings are computed once, summed over the subtree) and ends_sha256 (digest
    of the sorted, comma-joined ids of the conversations that end there).
    """
    spark, folder = turns.sparkSession, scratch_dir(turns.sparkSession, "prefix_trie")
    known = turns.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")))
    placed = stored(_beginnings(known), f"{folder}/turns")
    ids = placed.where("depth = 1").select("conv_id", F.lit(False).alias("ends"))
    if conversations is not None:
        ids = ids.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(True).alias("ends")))
    roots = ids.groupBy("conv_id").agg(F.min("ends").alias("ends")).selectExpr(
        "conv_id", "0L as depth", "0L as words", "ends", "0L as x", "0L as y", "null as up_x", "null as up_y")
    members = placed.unionByName(roots)

    nodes = stored(members.groupBy("x", "y").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.count(F.lit(1)).alias("n_convs"),
        F.min("words").alias("words"), F.min("up_x").alias("up_x"), F.min("up_y").alias("up_y")), f"{folder}/nodes")
    children = nodes.where("depth > 0").groupBy(F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(
        F.count(F.lit(1)).alias("n_children"))
    marks = [F.struct(*pair).alias(name) for name, pair in (("node", ("x", "y")), ("parent", ("up_x", "up_y")))]
    tree = stored(nodes.join(children, ["x", "y"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
                  .select("*", *marks).withColumn("parent", F.when(F.col("depth") > 0, F.col("parent"))), f"{folder}/tree")
    measured = tree.withColumns({
        "n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")})
    totals = subtree_totals(measured, ["n_leaves", "saved_tokens"], folder)
    parents = tree.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        tree.join(totals, "node").join(_ends(members), ["x", "y"], "left").join(parents, "parent", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
