"""Mixing of sources to target weights, over a tree of domains, languages and sources.

A token budget flows down the tree. Siblings share their parent's budget by weight, and each
takes at most what its own subtree can give when repeated for the epochs allowed. What one
sibling can't take goes to the others by weight; only a subtree that is used up as a whole passes
budget on to its parent's siblings. Each leaf then gives whole epochs and, for the rest of its
budget, the first documents of one more epoch in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.operators.graph import Steps

PART_BITS = 12  # of the hash that orders a leaf's documents, looked at in one step


def share_budget(leaves: DataFrame, levels: Sequence[str], total: float | None,
                 weights: Mapping[tuple[str, ...], float], max_epochs: float) -> DataFrame:
    """Budget of every leaf: ``leaves`` (levels, supply) with ``budget``.

    ``weights`` maps a node's path from the root to its weight among its siblings, 1 if left out;
    with 0 the node gets nothing. Without ``total``, the budget is all there is to supply.
    """
    spark = leaves.sparkSession
    paths = spark.createDataFrame([("\t".join(p), float(w)) for p, w in weights.items()] or
                                  [("", 1.0)], "path string, weight double")
    nodes, names = leaves.withColumn("cap", F.col("supply") * float(max_epochs)), list(levels)
    for i in range(1, len(names) + 1):
        own = F.coalesce(F.col("weight"), F.lit(1.0))
        nodes = (nodes.withColumn("path", F.concat_ws("\t", *names[:i])).join(paths, "path", "left")
                 .withColumn(f"w{i}", own).drop("path", "weight")
                 .withColumn("cap", F.when(F.col(f"w{i}") > 0, F.col("cap")).otherwise(0.0)))
    budget = F.sum("supply").over(Window.partitionBy()) if total is None else F.lit(float(total))
    nodes = nodes.withColumn("budget", F.least(budget, F.sum("cap").over(Window.partitionBy())))
    for i in range(1, len(names) + 1):
        parent, node = names[:i - 1], names[:i]
        level = (nodes.groupBy(*node).agg(F.sum("cap").alias("cap"), F.first(f"w{i}").alias("w"),
                                          F.first("budget").alias("above"))
                 .withColumn("full", F.when(F.col("w") > 0, F.col("cap") / F.col("w"))
                             .otherwise(0.0)))
        order = Window.partitionBy(*parent).orderBy("full", names[i - 1])
        before = F.coalesce(F.sum("cap").over(order.rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0.0))
        after = F.sum("w").over(order.rowsBetween(0, Window.unboundedFollowing))
        # A sibling is used up if the budget lasts until all heavier supplied ones reach its level.
        level = level.withColumn("used_up", before + F.col("full") * after
                                 <= F.col("above") * (1 + 1e-12))
        whole = Window.partitionBy(*parent)
        left = F.col("above") - F.sum(F.when(F.col("used_up"), F.col("cap")).otherwise(0.0)) \
            .over(whole)
        open_weight = F.sum(F.when(F.col("used_up"), 0.0).otherwise(F.col("w"))).over(whole)
        level = level.select(*node, F.when(F.col("used_up"), F.col("cap"))
                             .otherwise(F.greatest(left, F.lit(0.0)) * F.col("w") / open_weight)
                             .alias("budget"))
        nodes = nodes.drop("budget").join(level, node)
    return nodes.select(*names, "supply", "budget")


def _budget_end(leaves: DataFrame, drawn: DataFrame, names: Sequence[str], end: str) -> DataFrame:
    """``leaves`` with the number of the part in which each leaf's budget ends, as ``end``, and the
    tokens before it. A leaf that ends in none gets a number above all parts."""
    run = Window.partitionBy(*names).orderBy("__part")
    found = (drawn.groupBy(*names, "__part", "__rest", "__before").agg(F.sum("__tokens").alias("n"))
             .withColumn("upto", F.col("__before") + F.sum("n").over(run))
             .filter(F.col("upto") > F.col("__rest"))
             .groupBy(*names).agg(F.min(F.struct("__part", (F.col("upto") - F.col("n"))
                                                 .alias("before"))).alias("found")))
    return leaves.join(found, names, "left").select(
        *[c for c in leaves.columns if c != "__before"],
        F.coalesce("found.__part", F.lit(1 << PART_BITS)).alias(end),
        F.coalesce("found.before", "__before").alias("__before"))


def mix_sources(docs: DataFrame, levels: Sequence[str],
                weights: Mapping[tuple[str, ...], float], *, total: float | None = None,
                max_epochs: float = 4, seed: int = 0, key: str = "doc_id", text: str = "text",
                tokens: Column | None = None) -> DataFrame:
    """``docs`` mixed to the weights, with ``epoch``: a document once for each epoch it is in.

    ``levels`` name the columns of the tree from the root down. ``tokens`` sizes a document; by
    default a token is four bytes of text, and a document has one at least. A document never goes
    past its leaf's budget, so a leaf may fall short by less than one document. Null levels
    form a node named ''. Null keys and repeated rows are documents like any other. A column of
    ``docs`` named epoch is replaced.
    """
    names = [f"__level{i}" for i in range(len(levels))]
    size = tokens if tokens is not None else F.greatest(
        F.ceil(F.octet_length(text) / 4).cast("long"), F.lit(1).cast("long"))
    sized = docs.select("*", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n)
                               for c, n in zip(levels, names)],
                        F.coalesce(size, F.lit(1)).cast("double").alias("__tokens"))
    steps = Steps(docs.sparkSession, "mix")
    leaves = steps.materialize(sized.groupBy(*names).agg(F.sum("__tokens").alias("supply")))
    plan = share_budget(leaves, names, total, weights, max_epochs)
    epochs = F.floor(F.col("budget") / F.col("supply") + 1e-9)
    plan = steps.materialize(plan.select(
        *names, epochs.cast("int").alias("__epochs"),
        F.greatest(F.col("budget") - epochs * F.col("supply"), F.lit(0.0)).alias("__rest")))

    # Documents are drawn in the order of a hash. Its first bits say in which part of the leaf the
    # budget ends, the next ones in which part of that part, so only a tiny rest is sorted.
    draw = F.xxhash64(F.lit(seed), "__epochs", key, text)
    parts = [F.shiftrightunsigned("__draw", 64 - PART_BITS * i).bitwiseAND((1 << PART_BITS) - 1)
             .cast("int") for i in (1, 2)]
    ends, here = plan.withColumn("__before", F.lit(0.0)), F.lit(True)
    for i, part in enumerate(parts):
        drawn = sized.join(ends, names).withColumn("__draw", draw).filter(here)
        ends = steps.materialize(_budget_end(ends, drawn.withColumn("__part", part), names, f"__end{i}"))
        here = here & (part == F.col(f"__end{i}"))

    drawn = sized.join(ends, names).withColumn("__draw", draw)
    first, second = parts
    inside = (first < F.col("__end0")) | ((first == F.col("__end0")) & (second < F.col("__end1")))
    copies = F.col("__epochs") + inside.cast("int")
    whole = (drawn.filter(copies > 0)
             .withColumn("epoch", F.explode(F.sequence(F.lit(0), copies - 1))))
    upto = Window.partitionBy(*names).orderBy("__draw").rowsBetween(Window.unboundedPreceding, 0)
    last = (drawn.filter(here)
            .withColumn("__upto", F.col("__before") + F.sum("__tokens").over(upto))
            .filter(F.col("__upto") <= F.col("__rest")).withColumn("epoch", F.col("__epochs")))
    kept = [c for c in docs.columns if c != "epoch"]
    return whole.select(*kept, "epoch").unionByName(last.select(*kept, "epoch"))
