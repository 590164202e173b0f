"""Near-duplicate documents by ProbMinHash signatures, banding and exact verification.

Each distinct text is a set of five-word shingles weighted by how often they occur, on a logarithmic scale so that a
phrase repeated a thousand times doesn't drown the rest of the text. Shingles arrive at a text's
registers in a Poisson process whose rate is their weight; a register keeps the first to arrive. Two texts agree in
a register with the probability Jaccard similarity of their weighted shingles. A shingle whose next arrival comes
later than every register's first is done, so most take one step.

Texts that agree in a whole band of registers may be similar. A bucket of such texts offers a few hubs, and every text
meets the likeliest of its buckets' hubs, not all others. As long as buckets hold texts of different classes, these meet
further hubs, chosen anew each time, until a turn finds few new links. The number of comparisons thus grows with the
number of texts, however large a group is. Buckets that hold several classes even then are finished exactly: all their
texts of different classes are compared, in blocks, so that no task grows with the bucket.

One bit of each register makes a short sketch. Two texts are compared in full only if their sketches agree well enough,
so texts that merely share a common passage cost next to nothing.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from delayflow.llm.components import connected_components, merge_components
from delayflow.llm.lineage import stored
from delayflow.llm.textarrays import Words, mix, shingles, slices, weighted, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
HUBS = 3  # texts that a text is compared with in a turn
SETTLED = 50  # turns end when one text in so many finds a new link; all others are then compared
BANDS, ROWS = 30, 5  # texts of similarity 0.8 share a band with probability 0.99999
SKETCH = "struct<x: long, y: long, z: long>"  # one bit for each of the 150 registers
# Registers that differ do so in their bit half of the time. Texts of similarity 0.8 differ in 15 bits, and in more
# than 30 with probability 0.0001.
SKETCH_BITS = 30
BLOCK = 512  # texts of a bucket that meet another such block in one piece
POOL = 4096  # texts of small buckets that are looked at together


def signatures(found: Words, registers: int) -> np.ndarray:
    """ProbMinHash signatures, one row per text; a text without shingles gets zeros."""
    owner, element, count = weighted(found)
    weight = 1 + np.log(count)
    n = len(found.offsets) - 1
    first = np.full(n * registers, np.inf)
    holder = np.zeros(n * registers, np.uint64)
    time, seed = np.zeros(len(owner)), element
    while len(owner):
        seed = seed + np.uint64(0xD1B54A32D192ED03)
        dice = mix(seed)
        time = time - np.log(((dice >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / weight
        at = owner * registers + (mix(dice) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        holder[at[won]] = element[won]
        going = time < first.reshape(n, registers).max(axis=1)[owner]
        owner, element, weight, time, seed = (x[going] for x in (owner, element, weight, time, seed))
    return holder.reshape(n, registers)


def sketches(sign: np.ndarray) -> pa.StructArray:
    """The lowest bit of each register, packed into three integers a text."""
    bits = np.zeros((len(sign), 24), np.uint8)
    packed = np.packbits((sign & np.uint64(1)).astype(bool), axis=1)
    bits[:, :packed.shape[1]] = packed
    return pa.StructArray.from_arrays([pa.array(x) for x in bits.view(np.int64).T.copy()], ["x", "y", "z"])


def _sign(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            found = shingles(word_hashes(part.column("text")), SHINGLE_WORDS)
            some = np.flatnonzero(np.diff(found.offsets))
            sign = signatures(found, BANDS * ROWS)[some]
            bands = np.zeros((len(some), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for row in range(ROWS):
                bands = mix(bands + sign.reshape(-1, BANDS, ROWS)[:, :, row])
            yield pa.RecordBatch.from_arrays(
                [part.column("key").take(pa.array(some)), sketches(sign),
                 pa.ListArray.from_arrays(np.arange(len(some) + 1, dtype=np.int32) * BANDS,
                                          pa.array(bands.view(np.int64).ravel()))], ["key", "sketch", "bands"])


def _distance(left: Column, right: Column) -> Column:
    """In how many bits two sketches differ."""
    return sum(F.bit_count(left[part].bitwiseXOR(right[part])) for part in ("x", "y", "z"))


def _sets(batches):
    """The distinct shingles of each text, as 32-bit numbers: enough to tell the shingles of two texts apart."""
    for batch in batches:
        for part in slices(batch, "text"):
            owner, element, _ = weighted(shingles(word_hashes(part.column("text")), SHINGLE_WORDS))
            offsets = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
            sets = pa.ListArray.from_arrays(offsets, pa.array(element.astype(np.uint32).view(np.int32)))
            yield pa.RecordBatch.from_arrays([part.column("key"), sets], ["key", "shingles"])


def _similar(pairs: DataFrame, compared: DataFrame) -> DataFrame:
    """Those of the pairs ``a``, ``b`` whose texts are similar enough."""
    left = compared.select(F.col("key").alias("a"), F.col("shingles").alias("left"))
    right = compared.select(F.col("key").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    either = F.size("left") + F.size("right") - common
    return pairs.join(left, "a").join(right, "b").where(common >= SIMILARITY * either).select("a", "b")


def _unsettled(members: DataFrame, classes: DataFrame) -> DataFrame:
    """The texts in buckets of several classes, with their class ``root``, the bucket's largest class ``main``, and how
    many texts are in that (``n_main``) and in the others (``n_rest``)."""
    placed = members.join(classes.withColumnRenamed("node", "key"), "key", "left") \
        .select("band", "key", "sketch", F.coalesce("root", "key").alias("root"))
    sizes = placed.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"))
    mixed = sizes.groupBy("band").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.max("n").alias("n_main"),
                                      (F.sum("n") - F.max("n")).alias("n_rest")).where("n_rest > 0")
    return placed.join(mixed, "band")


def _meetings(members: DataFrame, classes: DataFrame, turn: int) -> DataFrame:
    """Pairs ``a``, ``b`` of texts with like sketches that share a bucket but not yet a class, ``HUBS`` at most for each
    text.

    A bucket offers its texts a hub of its largest class and one of another class, chosen anew in every turn. Of all the
    hubs that its buckets offer, a text meets those with the sketches most like its own.
    """
    unsettled = _unsettled(members, classes)
    hub, in_main = F.struct("root", "key", "sketch"), F.col("root") == F.col("main")
    offered = unsettled.groupBy("band").agg(F.array_compact(F.array(
        F.min_by(F.when(in_main, hub), F.when(in_main, F.xxhash64(F.lit(turn), "key"))),
        F.min_by(F.when(~in_main, hub), F.when(~in_main, F.xxhash64(F.lit(turn), "root"))))).alias("hubs"))
    near = F.transform(F.filter("hubs", lambda hub: (hub["root"] != F.col("root"))
                                & (_distance(hub["sketch"], F.col("sketch")) <= SKETCH_BITS)),
                       lambda hub: F.struct(_distance(hub["sketch"], F.col("sketch")).alias("distance"), hub["key"].alias("key")))
    met = unsettled.join(offered, "band").select("key", near.alias("near")).where("size(near) > 0").groupBy("key") \
        .agg(F.slice(F.sort_array(F.array_distinct(F.flatten(F.collect_list("near")))), 1, HUBS)["key"].alias("hubs"))
    return met.select("key", F.explode("hubs").alias("hub")) \
        .select(F.greatest("key", "hub").alias("a"), F.least("key", "hub").alias("b")).distinct()


def _alike_texts(rows: pa.Table) -> pa.Table:
    """For each cell, the texts whose sketch is like that of a text of another class there, in order of their keys."""
    rows = rows.combine_chunks().sort_by([("cell", "ascending"), ("key", "ascending")])
    cell = rows["cell"].to_numpy()
    root = pc.rank(rows["root"], tiebreaker="min").to_numpy()
    sketch = [rows[part].to_numpy() for part in ("x", "y", "z")]
    cuts = [0, *(np.flatnonzero(np.diff(cell)) + 1).tolist(), len(cell)]
    found = []
    for begin, end in zip(cuts, cuts[1:]):
        bits = sum(np.bitwise_count(part[begin:end, None] ^ part[begin:end]) for part in sketch)
        near = (bits <= SKETCH_BITS) & (root[begin:end, None] != root[begin:end])
        found.append(begin + np.flatnonzero(near.any(axis=1)))
    found = [places for places in found if len(places)]
    taken = rows.take(pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))).combine_chunks()
    texts = pa.StructArray.from_arrays([pa.concat_arrays(taken[name].cast(pa.binary()).chunks) if len(taken) else
                                        pa.array([], pa.binary()) for name in ("key", "root")], ["key", "root"])
    offsets = np.cumsum([0, *map(len, found)]).astype(np.int32)
    return pa.table({"texts": pa.ListArray.from_arrays(pa.array(offsets), texts)})


def _links(rows: pa.Table) -> pa.Table:
    """All similar pairs of texts of different classes. Common shingles are counted for all pairs at once."""
    rows = rows.combine_chunks()
    sizes = pc.list_value_length(rows["shingles"]).to_numpy().astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    _, item, held = np.unique(pc.list_flatten(rows["shingles"]).to_numpy(), return_inverse=True, return_counts=True)
    several = held > 1  # the others are in one text only
    owner, item = owner[several[item]], (np.cumsum(several) - 1)[item[several[item]]]
    order = np.argsort(item, kind="stable")
    owner, item, width = owner[order], item[order], 4096
    common = np.zeros((len(sizes), len(sizes)))
    for first in range(0, int(several.sum()), width):
        begin, end = np.searchsorted(item, [first, first + width])
        holds = np.zeros((len(sizes), width), np.float32)
        holds[owner[begin:end], item[begin:end] - first] = 1
        common += holds @ holds.T
    root = pc.rank(rows["root"], tiebreaker="min").to_numpy()
    similar = (common >= SIMILARITY * (sizes[:, None] + sizes - common)) & (root[:, None] != root)
    a, b = np.nonzero(np.triu(similar))
    return pa.table({"a": rows["key"].take(pa.array(a)), "b": rows["key"].take(pa.array(b))})


def _rest(members: DataFrame, classes: DataFrame, compared: DataFrame) -> DataFrame:
    """All similar pairs ``a``, ``b`` of texts that share a bucket but not a class.

    A bucket's texts are dealt into blocks, and each two blocks meet in a cell of their own. Texts of the largest
    class need not meet each other. Cells of the same texts, as like texts share many buckets, are compared once.
    """
    in_main = F.col("root") == F.col("main")
    rest, main = (F.ceil(F.col(n) / BLOCK) for n in ("n_rest", "n_main"))  # the blocks of the largest class come last
    block = F.pmod(F.xxhash64("key"), F.when(in_main, main).otherwise(rest)) + F.when(in_main, rest).otherwise(0)
    others = F.filter(F.sequence(F.lit(0), F.when(in_main, rest).otherwise(rest + main) - 1), lambda i: i != F.col("block"))
    cells = stored(_unsettled(members, classes).withColumn("block", block).withColumn("other", F.explode(others)).select(
        F.xxhash64("band", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "key", "root",
        "sketch.*"))
    pools = 1 + cells.count() // POOL
    alike = cells.groupBy(F.pmod("cell", F.lit(pools)).alias("pool")) \
        .applyInArrow(_alike_texts, "texts array<struct<key: binary, root: binary>>").distinct()
    return alike.select(F.xxhash64("texts").alias("cell"), F.inline("texts")).join(compared, "key") \
        .groupBy("cell").applyInArrow(_links, "a binary, b binary") \
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def text_classes(texts: DataFrame) -> DataFrame:
    """Classes of similar texts, from each text's ``key`` (equal for equal texts only) and ``text``.

    One row for each key that has similar texts: ``key``, ``root`` (the same for all of a class) and ``n``, the number
    of texts that it was found similar to. Keys without a row are alone.
    """
    nodes = stored(texts.mapInArrow(_sign, f"key binary, sketch {SKETCH}, bands array<long>").groupBy("key")
                   .agg(F.any_value(F.struct("sketch", "bands")).alias("found")).select("key", "found.*"))
    members = nodes.select("key", F.explode("bands").alias("band"))
    buckets = members.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    shared = stored(members.join(buckets, "band").join(nodes.select("key", "sketch"), "key"))
    compared = stored(texts.join(shared.select("key").distinct(), "key", "left_semi").groupBy("key")
                      .agg(F.any_value("text").alias("text")).mapInArrow(_sets, "key binary, shingles array<int>"))

    n_texts, turn = compared.count(), 0
    classes = nodes.sparkSession.createDataFrame([], "node binary, root binary")
    tried = links = classes.toDF("a", "b")
    while True:
        pairs = stored(_meetings(shared, classes, turn).join(tried, ["a", "b"], "left_anti"))
        new, turn = stored(_similar(pairs, compared)), turn + 1
        found = new.count()
        if found:
            tried, links, classes = tried.unionByName(pairs), links.unionByName(new), merge_components(classes, new)
        if found * SETTLED <= n_texts:
            break
    new = stored(_rest(shared, classes, compared))
    if not new.isEmpty():
        links, classes = links.unionByName(new), merge_components(classes, new)

    degree = links.select(F.explode(F.array("a", "b")).alias("key")).groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    return classes.withColumnRenamed("node", "key").join(degree, "key")


def duplicate_classes(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per row: ``doc_id``, ``class_id`` (the least id of its class), ``n_links`` and ``kept``.

    A class holds equal texts and texts linked by a chain of pairs with similarity 0.8 or more. ``n_links`` is the
    number of other texts that this row's text was found similar to while the classes were built; a class of n
    different texts has n - 1 links at least. ``kept`` is true for the least id. A null text belongs to no other;
    texts without words are alike only if equal. Texts under five words are compared as one shingle.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.unhex(F.md5(text)).alias("key"))
    texts = rows.select("key", "text").where("key is not null")
    found = text_classes(texts)
    narrow = rows.select("doc_id", "key").join(found, "key", "left").withColumn("root", F.coalesce("root", "key"))
    least = narrow.groupBy("root").agg(F.min("doc_id").alias("least"))
    return narrow.join(least, "root", "left").select(
        "doc_id", F.coalesce("least", "doc_id").alias("class_id"), F.coalesce("n", F.lit(0)).alias("n_links")) \
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def document_duplicates(spark, data_dir: str) -> DataFrame:
    """The class of near-duplicates of every document."""
    return duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
