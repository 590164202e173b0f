"""A hash tree over a dataset, with a proof for every row that it belongs to the dataset as published.

Rows are leaves, ordered within their tree (one for each language, say). Every ``FANOUT`` neighbours are hashed into one
node, those again, until one is left; the trees' roots are put together in the same way. A row's proof holds the
neighbours of each node on its way up, so the root can be worked out again from the row alone.

The digits of a leaf's place name its way through the tree. They are grouped away one after the other, each time nesting
the children in their parent, within blocks of ``FANOUT ** DIGITS`` leaves, so that no row grows with the dataset. The
nested rows are then opened again from the top, each child taking its way's neighbours along: within a block, proofs
need no join. Blocks are leaves of the next round, and get what lies above them from there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from delayflow.llm.lineage import stored

FANOUT = 8
DIGITS = 4
DIGEST = 64  # letters of a SHA-256 in hexadecimal
NO_PROOF = "array<struct<before: string, after: string>>"


def digest(*fields: Column) -> Column:
    """SHA-256 over all fields; each counts as ``-`` if null, else as its length in bytes, a colon and its text."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
                             for text in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf leads to with the neighbours in its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all neighbours in a proof, from the leaf upwards and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _height(leaves: Column) -> Column:
    """How often neighbours are hashed until one node is left."""
    return F.when(leaves > 1, F.length(F.conv((leaves - 1).cast("string"), 10, FANOUT))).otherwise(0)


def _placed(leaves: DataFrame) -> DataFrame:
    """Number the ``leaves`` of each ``part`` from 0 in order of ``row_id`` (``place``), and the parts (``tree``).

    Leaves are sorted by range, so a part may be spread over any number of tasks. What is counted in one place has a
    row for each task and part.
    """
    order = ["part", "row_id", "leaf"]
    sorted_leaves = stored(leaves.repartitionByRange(*order).sortWithinPartitions(*order)
                           .withColumns({"task": F.spark_partition_id(), "at": F.monotonically_increasing_id()}))
    runs = sorted_leaves.groupBy("part", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("part").orderBy("task")) - F.col("n")
    runs = runs.select("part", "task", (before - F.col("first")).alias("shift"),
                       _height(F.sum("n").over(Window.partitionBy("part"))).alias("height"),
                       (F.dense_rank().over(Window.orderBy("part")) - 1).cast("long").alias("tree")).alias("runs")
    same = F.expr("leaves.task = runs.task and leaves.part <=> runs.part")
    return sorted_leaves.alias("leaves").join(runs, same).select(
        "tree", (F.col("at") + F.col("shift")).alias("place"), "height", F.col("leaf").alias("node"), "row_id", "carried")


def _nested(nodes: DataFrame, inner: list[str]) -> DataFrame:
    """One row for each block of ``nodes``: its ``place`` among the blocks, its top ``node`` and its nested children.

    Beyond a tree's ``height`` a node has one child only and is that child.
    """
    digits = {f"digit{i}": F.expr(f"place div {FANOUT ** i} % {FANOUT}").cast("int") for i in range(DIGITS)}
    rows = nodes.withColumns(digits).withColumn("place", F.expr(f"place div {FANOUT ** DIGITS}")) \
        .repartition("tree", "place")
    for level, digit in enumerate(digits):
        above = list(digits)[level + 1:]
        children = F.sort_array(F.collect_list(F.struct(F.col(digit).alias("digit"), "node", *inner)))
        hashed = F.sha2(F.array_join("children.node", ""), 256)
        rows = rows.groupBy("tree", "place", "height", *above).agg(children.alias("children")) \
            .withColumn("node", F.when(F.col("height") > level, hashed).otherwise(F.col("children")[0]["node"]))
        inner = ["children"]
    return rows.withColumn("below", F.col("height")).withColumn("height", F.greatest(F.col("height") - DIGITS, F.lit(0)))


def _opened(blocks: DataFrame, inner: list[str]) -> DataFrame:
    """The nodes that ``_nested`` put into blocks, each with its ``proof``, from the proofs of the blocks."""
    rows = blocks.select("tree", "place", "below", "top", "children", "proof")
    for level in reversed(range(DIGITS)):
        kept = ["children"] if level else inner

        def child(node: Column, i: Column) -> Column:
            step = F.struct(F.substring(F.col("row"), F.lit(1), i * DIGEST).alias("before"),
                            F.substring(F.col("row"), (i + 1) * DIGEST + 1, F.lit(FANOUT * DIGEST)).alias("after"))
            way = F.when(F.col("below") > level, F.concat(F.array(step), F.col("proof"))).otherwise(F.col("proof"))
            return F.struct((F.col("place") * FANOUT + node["digit"]).alias("place"), node["node"].alias("node"),
                            *[node[name].alias(name) for name in kept], way.alias("proof"))

        rows = rows.withColumn("row", F.array_join("children.node", "")) \
            .select("tree", "below", "top", F.inline(F.transform("children", child)))
    return rows


def _with_proofs(nodes: DataFrame, tops, inner: list[str]) -> DataFrame:
    """The ``nodes`` of several trees with their ``top`` and ``proof``.

    ``tops`` takes the trees' top nodes (``tree``, ``node``) and returns what lies above them: ``tree``, ``top``, ``proof``.
    """
    highest = nodes.agg(F.max("height")).first()[0] or 0
    rounds, blocks = [], _nested(nodes, inner)
    for _ in range(DIGITS, highest, DIGITS):
        rounds.append(stored(blocks))
        blocks = _nested(rounds[-1].select("tree", "place", "height", "node"), [])
    whole = stored(blocks)
    above = tops(whole.select("tree", "node"))
    opened = whole.join(above, "tree")
    for below in reversed(rounds):
        ways = _opened(opened, []).select("tree", "place", "top", "proof")
        opened = below.join(ways, ["tree", "place"])
    return _opened(opened, inner)


def manifest(rows: DataFrame, part: Column, row_id: Column, leaf: Column, **carried: Column) -> DataFrame:
    """A hash tree over ``rows``: for each row ``row_id``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``carried``.

    Rows of one ``part`` make up a tree, in order of ``row_id``; null is a part of its own and comes first. Null ids come
    before others; of equal ids, the least ``leaf`` comes first, so the root doesn't depend on how rows are stored. Rows
    that are equal throughout get a leaf each. A dataset without rows gives no row. Parts are meant to be few, as
    languages or splits are: one task lists them.
    """
    more = F.struct(F.lit(0).alias("first"), *[column.alias(f"c{i}") for i, column in enumerate(carried.values())])
    leaves = _placed(rows.select(part.alias("part"), row_id.alias("row_id"), leaf.alias("leaf"), more.alias("carried")))

    def join_trees(subroots: DataFrame) -> DataFrame:
        nodes = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                _height(F.lit(subroots.count())).alias("height"), "node")
        above = _with_proofs(nodes, lambda root: root.select("tree", F.col("node").alias("top"),
                                                             F.array().cast(NO_PROOF).alias("proof")), [])
        return above.select(F.col("place").alias("tree"), F.struct(F.col("node").alias("subroot"),
                                                                   F.col("top").alias("root")).alias("top"), "proof")

    return _with_proofs(leaves, join_trees, ["row_id", "carried"]).select(
        "row_id", F.col("node").alias("leaf"), "top.subroot", "top.root", "proof",
        *[F.col("carried")[f"c{i}"].alias(name) for i, name in enumerate(carried)])


def document_manifest(spark, data_dir: str) -> DataFrame:
    """A proof for every document, and an audit of a copy in which every third text lost its capital letters.

    ``verified`` is false where the copy's document no longer leads to the published root.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    other = ["doc_id", "source", "lang", "n_chars"]
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0,
                     digest(*map(F.col, other), F.translate("text", capitals, capitals.lower())))
    leaf = digest(*map(F.col, other), F.col("text"))
    proven = manifest(docs, F.col("lang"), F.col("doc_id"), leaf, altered=altered)
    return proven.select(F.col("row_id").alias("doc_id"), "leaf", "subroot", "root",
                         proof_digest(F.col("proof")).alias("proof_sha256"),
                         fold(F.coalesce("altered", "leaf"), F.col("proof")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
