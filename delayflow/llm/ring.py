"""Sharding on a consistent-hash ring with virtual nodes and bounded loads.

Every shard stands on the ring many times. A document belongs to the first shard clockwise from its own place. A
shard takes no more than its load allows; what it cannot take goes on clockwise to the next shard with room. Loads
are exact, so shards differ by one document at most, and a change in the number of shards moves few documents.

The walk around the ring needs only the number of documents in each arc, a table bounded by the number of virtual
nodes. Documents never leave Spark.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NODES_PER_SHARD = 256
CELLS = 4096


def ring_nodes(spark, shards: int, nodes: int) -> list[tuple[int, int]]:
    """Place and shard of each virtual node, clockwise. A node's place does not depend on the number of shards."""
    table = spark.range(shards * nodes).select(
        F.xxhash64(F.lit("node"), F.expr(f"id div {nodes}"), F.expr(f"id % {nodes}")).alias("place"),
        F.expr(f"cast(id div {nodes} as int)").alias("shard"))
    return sorted((row["place"], row["shard"]) for row in table.collect())


def _constant(value, schema: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), schema)


def arc_of(place: Column, nodes: list[tuple[int, int]]) -> Column:
    """The index of the first node at or after ``place``; past the last node the ring begins anew."""
    cells: list[list[dict]] = [[] for _ in range(CELLS)]
    width, at = 2**64 // CELLS, 0
    for cell in range(CELLS):
        end = -2**63 + (cell + 1) * width
        while at < len(nodes) and nodes[at][0] < end:
            cells[cell].append({"place": nodes[at][0], "arc": at})
            at += 1
        cells[cell].append({"place": 2**63 - 1, "arc": at % len(nodes)})
    cell = F.get(_constant(cells, "array<array<struct<place: long, arc: int>>>"),
                 (F.shiftright(place, 64 - CELLS.bit_length() + 1) + CELLS // 2).cast("int"))
    return F.get(F.filter(cell, lambda node: node["place"] >= place), F.lit(0))["arc"]


def deal(counts: list[int], shard_of_arc: list[int], shards: int) -> list[list[dict]]:
    """For each arc, which stretch of its documents goes to which shard.

    First each shard takes from its own arcs, then the rest goes on clockwise. ``slot`` is the place in the shard of
    the stretch's first document.
    """
    total = sum(counts)
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    taken = [0] * shards
    pieces: list[list[dict]] = [[] for _ in counts]

    def take(arc: int, begin: int, shard: int) -> int:
        n = min(counts[arc] - begin, room[shard] - taken[shard])
        if n:
            pieces[arc].append({"end": begin + n, "shard": shard, "slot": taken[shard] - begin})
            taken[shard] += n
        return begin + n

    placed = [take(arc, 0, shard) for arc, shard in enumerate(shard_of_arc)]
    for arc, begin in enumerate(placed):
        step = arc
        while begin < counts[arc]:
            step = (step + 1) % len(counts)
            begin = take(arc, begin, shard_of_arc[step])
    return pieces


def assign_shards(docs: DataFrame, key: str, shards: int, nodes: int = NODES_PER_SHARD) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to every row.

    Rows with equal or null keys share a place on the ring and are told apart by a hash of the whole row; the
    result is the same on every run but for the order of rows that are equal throughout. Input columns named
    ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ring = ring_nodes(spark, shards, nodes)
    arc = arc_of(F.xxhash64(F.lit("key"), F.col(key).cast("string")), ring)
    docs = docs.drop("shard", "slot")
    found = {row["arc"]: row["n"] for row in
             docs.select(arc.alias("arc")).groupBy("arc").agg(F.count(F.lit(1)).alias("n")).collect()}
    pieces = deal([found.get(i, 0) for i in range(len(ring))], [shard for _, shard in ring], shards)
    order = Window.partitionBy("_arc").orderBy(F.xxhash64(F.lit("key"), F.col(key).cast("string")), key,
                                               F.xxhash64(*docs.columns))
    ranked = docs.withColumn("_arc", arc).withColumn("_rank", F.row_number().over(order) - 1)
    mine = F.get(_constant(pieces, "array<array<struct<end: long, shard: int, slot: long>>>"), F.col("_arc"))
    piece = F.get(F.filter(mine, lambda p: F.col("_rank") < p["end"]), F.lit(0))
    return ranked.withColumn("_piece", piece).select(
        *docs.columns, F.col("_piece")["shard"].alias("shard"),
        (F.col("_piece")["slot"] + F.col("_rank")).cast("long").alias("slot"))


def document_shards(spark, data_dir: str) -> DataFrame:
    """Sixteen shards of all documents whose counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(docs, "doc_id", 16).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
