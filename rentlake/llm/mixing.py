"""Mixing sources to target weights with a token budget.

Weights form a tree (for example domain, language, source). The budget flows from the root
to the leaves by weight; a leaf can use its tokens at most ``max_epochs`` times. What a leaf
cannot use goes to its siblings first and leaves the subtree only when all of it is full.

Each leaf then takes whole epochs of its documents and, of one more epoch in a seeded order,
the prefix that fills its budget. The prefix ends at a hash value per leaf, found from a
histogram of the order and the rows of one histogram cell, so a leaf with a third of all
documents is never sorted in one task.

Defined cases: null levels are their own branch. A null or empty text has no tokens; it is
taken with the prefix that covers its place. Leaves without a weight get none. Repeated rows
share their place in the order and are taken or left together.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlake.llm.tables import stored

CELLS = 1_024
WORD = r"[^\x20\x09-\x0D]+"


def _shared_out(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Give each row of ``weight, room`` its part of ``budget`` (the parent's): proportional to
    weight, with what does not fit spread over the siblings. Adds ``part``."""
    family = Window.partitionBy(*parents, F.lit(0))
    rising = family.orderBy(F.col("room") / F.col("weight"), "_id")
    nodes = nodes.withColumn("weight", F.greatest("weight", F.lit(1e-300)))
    # In order of room per weight, a node is full if the budget left at its turn would overfill it.
    nodes = nodes.withColumn("_used", F.coalesce(F.sum("room").over(rising.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    nodes = nodes.withColumn("_rest", F.sum("weight").over(rising.rowsBetween(0, Window.unboundedFollowing)))
    nodes = nodes.withColumn("_full", (F.col("budget") - F.col("_used")) * F.col("weight") >= F.col("room") * F.col("_rest"))
    full_room = F.sum(F.when(F.col("_full"), F.col("room")).otherwise(0.0)).over(family)
    open_weight = F.sum(F.when(F.col("_full"), 0.0).otherwise(F.col("weight"))).over(family)
    part = F.when(F.col("_full"), F.col("room")).otherwise((F.col("budget") - full_room) * F.col("weight") / open_weight)
    return nodes.withColumn("part", F.least("room", F.greatest(part, F.lit(0.0)))).drop("_used", "_rest", "_full")


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: float, max_epochs: float) -> DataFrame:
    """``levels, tokens, part`` from leaves with ``levels, tokens, weight``. A node weighs as
    much as its leaves together."""
    leaves = leaves.where("weight > 0").withColumn("room", F.col("tokens") * max_epochs)
    given = None
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = leaves.groupBy(*path).agg(F.sum("weight").alias("weight"), F.sum("room").alias("room"), F.sum("tokens").alias("tokens"))
        nodes = nodes.withColumn("_id", F.to_json(F.struct(*path)))
        if given is None:
            nodes = nodes.withColumn("budget", F.lit(float(budget)))
        else:
            above = given.select(*[F.col(c).alias(f"_{c}") for c in path[:-1]], F.col("part").alias("budget"))
            same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in path[:-1]])
            nodes = nodes.join(above, same).drop(*[f"_{c}" for c in path[:-1]])
        given = _shared_out(nodes, path[:-1])
    return given.select(*levels, "tokens", "part")


def mixed(docs: DataFrame, weights: DataFrame, levels: list[str], tokens: Column, budget: float, max_epochs: float = 2.0,
          seed: int = 1) -> DataFrame:
    """``docs`` with ``copies``: how often each document is taken (0: left out).

    ``levels`` are columns of ``docs``; ``weights`` holds the same columns and ``weight``;
    ``tokens`` is the size of a document. Columns starting with an underscore are reserved.
    """
    place = F.xxhash64(F.lit(seed), "doc_id")
    cell = F.shiftright(place, 54)
    rows = docs.withColumns({"_tokens": F.coalesce(tokens.cast("double"), F.lit(0.0)), "_place": place, "_cell": cell})
    slim = stored(rows.select(*levels, "_tokens", "_place", "_cell"), "mixing-sizes")
    cells = slim.groupBy(*levels, "_cell").agg(F.sum("_tokens").alias("_tokens"))
    same = lambda prefix: reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"{prefix}{c}")) for c in levels])
    named = lambda df, prefix: df.withColumnsRenamed({c: f"{prefix}{c}" for c in levels})
    leaves = cells.groupBy(*levels).agg(F.sum("_tokens").alias("tokens")).join(named(weights, "_w_"), same("_w_"))
    plan = stored(leaf_budgets(leaves.select(*levels, "tokens", "weight"), levels, budget, max_epochs)
                  .withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("part") / F.col("tokens") + 1e-9)).otherwise(0))
                  .withColumn("rest", F.greatest(F.col("part") - F.col("epochs") * F.col("tokens"), F.lit(0.0))), "leaf-budgets")
    plan = named(plan, "_p_")
    up_to = Window.partitionBy(*levels).orderBy("_cell")
    ends = cells.withColumn("_before", F.sum("_tokens").over(up_to) - F.col("_tokens"))
    last = (ends.join(plan, same("_p_")).where("_before <= rest AND rest < _before + _tokens")
            .select(*[F.col(c).alias(f"_c_{c}") for c in levels], F.col("_cell").alias("_c_cell"), "_before", "rest"))
    # Only the cell in which the budget ends is put in order row by row.
    inside = slim.join(last, same("_c_") & (F.col("_cell") == F.col("_c_cell")))
    places = inside.groupBy(*levels, "_place", "_before", "rest").agg(F.sum("_tokens").alias("_tokens"))
    so_far = F.col("_before") + F.sum("_tokens").over(Window.partitionBy(*levels).orderBy("_place"))
    cut = places.withColumn("_sum", so_far).groupBy(*levels).agg(
        F.min(F.when(F.col("_sum") > F.col("rest"), F.col("_place"))).alias("_cut"))
    cuts = named(stored(cut, "mixing-cuts"), "_k_")
    limits = plan.join(cuts, reduce(Column.__and__, [F.col(f"_p_{c}").eqNullSafe(F.col(f"_k_{c}")) for c in levels]), "left")
    limits = limits.select(*[f"_p_{c}" for c in levels], F.col("epochs").alias("_epochs"), F.col("rest").alias("_rest"), "_cut")
    extra = (F.col("_rest") > 0) & (F.col("_cut").isNull() | (F.col("_place") < F.col("_cut")))
    copies = F.coalesce((F.col("_epochs") + extra.cast("int")).cast("int"), F.lit(0))
    return rows.join(limits, same("_p_"), "left").select(*[docs[c] for c in docs.columns if c != "copies"], copies.alias("copies"))


def smoothed_weights(docs: DataFrame, levels: list[str], tokens: Column, power: float = 0.7) -> tuple[DataFrame, float]:
    """Weights that grow with a leaf's tokens to a power below 1, and the corpus's tokens."""
    sizes = stored(docs.groupBy(*levels).agg(F.sum(tokens).cast("double").alias("size")), "leaf-sizes")
    total = sizes.agg(F.sum("size")).first()[0] or 0.0
    return sizes.select(*levels, F.pow("size", F.lit(power)).alias("weight")), total


def length_class(text: Column) -> Column:
    """Short (under 2,000 characters) and long texts are mixed as two domains."""
    return F.when(F.length(text) >= 2_000, "long").otherwise("short")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each document enters a mix that favours small sources, at the corpus's own size."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "lang", "source", "text")
    tokens = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    sized = docs.withColumn("length_class", length_class(F.col("text"))).withColumn("n_tokens", tokens).drop("text")
    levels = ["length_class", "lang", "source"]
    sized = stored(sized, "document-sizes")
    weights, total = smoothed_weights(sized, levels, F.col("n_tokens"))
    return mixed(sized, weights, levels, F.col("n_tokens"), total)
