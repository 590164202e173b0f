"""Mixing sources to target weights with hierarchical budgets.

A token budget is divided down a tree (domain, language, source) by weight. A branch that has too few tokens gives
what it cannot use to its siblings first; only what the whole family cannot use goes to the families beside it.
Each leaf then reads its documents in a seeded order, epoch after epoch, until its budget is used up.

Built from SQL functions only. Budgets are worked out on one row per branch; the running token count of a leaf is
taken over slices of its order, so no leaf has to fit into one task.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DOCUMENTS_PER_SLICE = 20_000

# Target weights by level; a name that is not listed gets the weight under "".
WEIGHTS = {
    "domain": {"prose": 0.9, "tabular": 0.1},
    "lang": {"en": 0.55, "de": 0.17, "fr": 0.16, "es": 0.12, "": 0.02},
    "source": {"": 1.0},
}


def n_tokens(text: Column) -> Column:
    """Tokens of a text, counted as words between single spaces; 0 for null."""
    return F.coalesce(F.size(F.split(F.nullif(text, F.lit("")), " ")), F.lit(0)).cast("long")


def domain(text: Column) -> Column:
    """Texts with cells between bars are tables, all others prose."""
    return F.when(F.contains(F.coalesce(text, F.lit("")), F.lit(" | ")), "tabular").otherwise("prose")


def share_out(families: DataFrame, parents: list[str]) -> DataFrame:
    """Divide each family's ``budget`` among its members by ``weight``, none getting more than its ``supply``.

    Members are taken in order of supply for their weight: as long as a member's fair share of what is left exceeds
    its supply it gets all it has, and those after it divide the rest.
    """
    order = Window.partitionBy(*parents).orderBy(F.col("supply") / F.col("weight"), "branch")
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    shared = families.withColumn("fair", (F.col("budget") - F.coalesce(F.sum("supply").over(before), F.lit(0)))
                                 / F.sum("weight").over(after)) \
        .withColumn("full", F.col("supply") <= F.col("fair") * F.col("weight"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("supply") / F.col("weight"), "branch", "fair"))) \
        .over(Window.partitionBy(*parents))["fair"]
    return shared.withColumn("level", level).withColumn(
        "budget", F.when(F.col("full"), F.col("supply")).otherwise(F.col("level") * F.col("weight"))) \
        .drop("fair", "full", "level")


def weight_of(name: Column, listed: dict[str, float]) -> Column:
    """The weight of a branch: its own, else that of all branches that aren't listed, else 1."""
    weights = F.from_json(F.lit(json.dumps(listed)), "map<string, double>")
    return F.coalesce(F.try_element_at(weights, name), F.try_element_at(weights, F.lit("")), F.lit(1.0))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], budget: float,
                 epochs: int) -> DataFrame:
    """Tokens to read from each leaf. ``leaves``: the level columns, n_docs and tokens, one row per leaf.

    ``budget`` is a share of all tokens there are.
    """
    found = leaves.agg((F.sum("tokens") * budget).alias("budget"))
    for depth, level in enumerate(levels):
        parents = levels[:depth]
        branches = leaves.groupBy(*levels[:depth + 1]).agg((F.sum("tokens") * epochs).cast("double").alias("supply")) \
            .withColumn("weight", weight_of(F.col(level), weights.get(level, {}))).withColumn("branch", F.col(level)) \
            .withColumns({"supply": F.when(F.col("weight") > 0, F.col("supply")).otherwise(0.0),  # left out
                          "weight": F.when(F.col("weight") > 0, F.col("weight")).otherwise(1.0)})
        families = branches.join(found, parents) if parents else branches.crossJoin(found)  # one row: the whole budget
        found = share_out(families, parents).select(*levels[:depth + 1], "budget")
    return leaves.join(found, levels)


def mix(docs: DataFrame, doc_id: str, text: str, levels: dict[str, Column], weights: dict[str, dict[str, float]],
        budget: float = 1.0, epochs: int = 2, seed: int = 17) -> DataFrame:
    """Add ``n_copies``, how often each row is read: once for each epoch that its leaf's budget reaches.

    ``budget`` is the share of all tokens to read and ``epochs`` the most often one document may be read. Null
    branch names count as the branch "". A branch of weight 0 isn't read at all. Documents without tokens belong to every epoch that is begun. Other columns
    pass through; an input column ``n_copies`` is replaced. The tables that steer the selection have one row for
    each leaf or slice of a leaf.
    """
    kept, names = docs.drop("n_copies"), [f"_{level}" for level in levels]
    rows = kept.withColumns({f"_{level}": F.coalesce(column.cast("string"), F.lit(""))
                             for level, column in levels.items()}) \
        .withColumn("_tokens", n_tokens(F.col(text))) \
        .withColumn("_order", F.xxhash64(F.lit(seed), F.col(doc_id).cast("string"), F.md5(F.coalesce(text, F.lit("")))))
    narrow = rows.select(*names, "_tokens", "_order")
    leaves = narrow.groupBy(*names).agg(F.count(F.lit(1)).alias("n_docs"), F.sum("_tokens").alias("tokens"))
    left_out = reduce(Column.__or__, [weight_of(F.col(f"_{k}"), weights.get(k, {})) <= 0 for k in levels])
    budgets = leaf_budgets(leaves, names, {f"_{k}": v for k, v in weights.items()}, budget, epochs).select(
        *names, "tokens", (F.floor(F.col("n_docs") / DOCUMENTS_PER_SLICE) + 1).alias("n_slices"),
        F.least(F.col("budget"), F.col("tokens") * F.lit(float(epochs))).alias("budget")) \
        .withColumn("whole", F.when(left_out, 0).otherwise(
            F.coalesce(F.floor(F.try_divide("budget", "tokens") + 1e-9), F.lit(epochs)))) \
        .withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("whole") * F.col("tokens")))
    # An order is a signed 64-bit hash; slices cut its range evenly.
    slice_of = F.floor((F.col("_order") / F.lit(2.0**64) + 0.5) * F.col("n_slices"))
    sliced = narrow.join(budgets, names).withColumn("_slice", slice_of) \
        .groupBy(*names, "_slice").agg(F.sum("_tokens").alias("in_slice"), F.first("rest").alias("rest"))
    running = Window.partitionBy(*names).orderBy("_slice")
    # The slice in which the budget ends: its documents are counted one by one.
    cut = sliced.withColumn("until", F.sum("in_slice").over(running)).where(F.col("until") > F.col("rest")) \
        .groupBy(*names).agg(F.min_by(F.struct("_slice", (F.col("until") - F.col("in_slice")).alias("before")),
                                      "_slice").alias("cut"))
    inside = narrow.join(budgets.join(cut, names), names).where(slice_of == F.col("cut")["_slice"])
    one_by_one = Window.partitionBy(*names).orderBy("_order").rangeBetween(Window.unboundedPreceding, 0)
    last = inside.withColumn("until", F.col("cut")["before"] + F.sum("_tokens").over(one_by_one)) \
        .where(F.col("until") <= F.col("rest")).groupBy(*names).agg(F.max("_order").alias("last"))
    limits = budgets.join(cut, names, "left").join(last, names, "left")
    limits = limits.select(*names, "whole", "rest", "n_slices", "last", F.col("cut")["_slice"].alias("cut"))
    in_rest = (F.col("rest") > 0) & (F.col("cut").isNull() | (slice_of < F.col("cut")) | (
        (slice_of == F.col("cut")) & (F.col("_order") <= F.coalesce("last", F.lit(-2**63)))))
    return rows.join(limits, names).withColumn("n_copies", (F.col("whole") + in_rest.cast("int")).cast("int")) \
        .select(*kept.columns, "n_copies")


def document_mix(spark, data_dir: str) -> DataFrame:
    """How often each document is read when domains, languages and sources are mixed to the target weights."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    levels = {"domain": domain(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    mixed = docs.select("doc_id", "text", "lang", "source")
    return mix(mixed, "doc_id", "text", levels, WEIGHTS).drop("text")
