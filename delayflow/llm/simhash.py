"""Near-duplicate documents by SimHash fingerprints, found by hashing the ball around each fingerprint.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the hashes of the text's shingles. Texts are
linked if their fingerprints differ in ``RADIUS`` bits or fewer. Then some value lies within half the radius of both. So
each fingerprint is sent to all variants within half the radius, and those that meet at a variant are linked.

There are 2,081 variants of each fingerprint, but they needn't all travel. The leading bits of a variant decide where it
is dealt with, and a fingerprint has few variants of these. It travels once for each, and its variants in the
other bits are made on arrival. All that meet at one variant are linked through the least of them, so the number of links
doesn't grow with the square of a group's size. Equal fingerprints are one from the start.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayflow.llm.components import connected_components
from delayflow.llm.lineage import stored
from delayflow.llm.textarrays import flat_bytes, lower_ascii, mix, slices

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
TOGETHER = 1024  # fingerprints, about, with variants of the same leading bits
POOL = 8192  # fingerprints for each pool of variants
HASHES = 1 << 18  # shingle hashes of one text that are held at a time
BLANKS = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def shingle_hashes(text: np.ndarray, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """XXH64 of each run of ``size`` words of a text in lower-case UTF-8, words joined by single spaces."""
    inside = np.concatenate([[False], ~BLANKS[text], [False]])
    begin, end = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    if not len(begin):
        return
    kept = inside[1:-1].copy()
    kept[end[:-1]] = True  # one blank after each word but the last
    joined = np.where(BLANKS[text], np.uint8(32), text)[kept].tobytes()
    lengths = end - begin
    last = np.cumsum(lengths + 1) - 1
    first = last - lengths
    runs = max(len(first) - size + 1, 1)
    first, last = first[:runs], last[min(size, len(last)) - 1:]
    hashed = xxhash.xxh64_intdigest
    for at in range(0, runs, HASHES):
        places = zip(first[at:at + HASHES].tolist(), last[at:at + HASHES].tolist())
        yield np.fromiter((hashed(joined[a:b], SEED) for a, b in places), np.uint64)


def fingerprint(text: np.ndarray) -> int:
    """The SimHash of a text in lower-case UTF-8; zero if it has no words."""
    votes, total = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text):
        votes += np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
        total += len(hashes)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big")


def _fingerprints(batches):
    for batch in batches:
        for part in slices(batch, "text"):
            raw, offsets = flat_bytes(part.column("text"))
            raw = lower_ascii(raw)
            prints = np.fromiter((fingerprint(raw[a:b]) for a, b in zip(offsets, offsets[1:])), np.uint64, len(part))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))],
                                             ["doc_id", "print"])


def flips(bits: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """All values of ``bits`` bits with ``most`` ones at most, fewest first, and how many ones each has."""
    found = [(sum(1 << bit for bit in chosen), n) for n in range(most + 1) for chosen in combinations(range(bits), n)]
    values, ones = zip(*found)
    return np.array(values, np.uint64), np.array(ones)


def leading_bits(prints: int) -> int:
    """How many leading bits deal the variants of so many fingerprints into small groups."""
    bits = 8
    while bits < 32 and prints * len(flips(bits, RADIUS // 2)[0]) > TOGETHER << bits:
        bits += 1
    return bits


def _sent(pools: int, bits: int):
    """Send each fingerprint to the pools of its variants in the leading bits: one row for each pool and batch."""
    def send(batches):
        leading, _ = flips(bits, RADIUS // 2)
        for batch in batches:
            prints = batch.column("print").to_numpy().view(np.uint64)
            for at in range(0, len(prints), POOL):
                part = prints[at:at + POOL]
                top = (part[:, None] >> np.uint64(64 - bits)) ^ leading
                pool = (mix(top + np.uint64(1)) % np.uint64(pools)).astype(np.int64).ravel()
                order = np.argsort(pool, kind="stable")
                row, flip = np.divmod(order, len(leading))
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(pool[order])) + 1])
                yield pa.RecordBatch.from_arrays([
                    pa.array(pool[order[cuts]]),
                    pa.ListArray.from_arrays(pa.array(np.append(cuts, len(order)), pa.int32()),
                                             pa.array(part[row].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(np.append(cuts, len(order)), pa.int32()),
                                             pa.array(flip.astype(np.int16)))], ["pool", "prints", "flips"])
    return send


def _met(rows: pa.Table, bits: int) -> pa.Table:
    """Links between the fingerprints of a pool that meet at a variant: ``a`` and the least of them, ``b``."""
    prints = pc.list_flatten(rows["prints"]).to_numpy().view(np.uint64)
    flip = pc.list_flatten(rows["flips"]).to_numpy()
    leading, spent = flips(bits, RADIUS // 2)
    others, ones = flips(64 - bits, RADIUS // 2)
    top = (prints >> np.uint64(64 - bits)) ^ leading[flip]
    order = np.lexsort((prints, top))
    prints, top, left = prints[order], top[order], RADIUS // 2 - spent[flip[order]]
    cuts = np.concatenate([[0], np.flatnonzero(np.diff(top)) + 1, [len(top)]])
    rest = np.uint64((1 << (64 - bits)) - 1)
    links = [np.zeros((0, 2), np.uint64)]
    for begin, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        if end - begin < 2:
            continue
        some = prints[begin:end]
        variants, owner = [], []
        for most in range(RADIUS // 2 + 1):
            chosen = np.flatnonzero(left[begin:end] == most)
            masks = others[:np.searchsorted(ones, most, "right")]
            variants.append(((some[chosen] & rest)[:, None] ^ masks).ravel())
            owner.append(np.repeat(chosen, len(masks)))
        variants, owner = np.concatenate(variants), np.concatenate(owner)
        order = np.argsort(variants, kind="stable")
        variants, owner = variants[order], owner[order]
        new = np.concatenate([[True], variants[1:] != variants[:-1]])
        if new.all():
            continue
        least = np.minimum.reduceat(owner, np.flatnonzero(new))[np.cumsum(new) - 1]
        pair = np.unique((owner * len(some) + least)[owner != least])
        links.append(np.stack([some[pair // len(some)], some[pair % len(some)]], axis=1))
    a, b = np.unique(np.concatenate(links), axis=0).T
    close = np.bitwise_count(a ^ b) <= RADIUS
    return pa.table({"a": a[close].view(np.int64), "b": b[close].view(np.int64)})


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct values of ``print`` within ``RADIUS`` bits of each other, at least by way
    of others."""
    total = prints.count()
    pools, bits = 1 + total // POOL, leading_bits(total)
    return prints.mapInArrow(_sent(pools, bits), "pool long, prints array<long>, flips array<short>") \
        .groupBy("pool").applyInArrow(lambda rows: _met(rows, bits), "a long, b long").distinct()


def fingerprint_classes(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Per row: ``doc_id``, its ``fingerprint`` in hexadecimal and ``component_id``, the least id that links lead to.

    Texts without words, null texts included, have fingerprint zero and are linked to each other like any others. Rows
    without an id are kept; ``component_id`` is null only if no row of the component has an id. Every row gets
    one row, repeated ids included.
    """
    rows = stored(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
                  .mapInArrow(_fingerprints, f"doc_id {docs.schema[doc_id].dataType.simpleString()}, print long"))
    prints = stored(rows.groupBy("print").agg(F.min("doc_id").alias("least")))
    classes = connected_components(fingerprint_links(prints.select("print"))).withColumnRenamed("node", "print")
    rooted = prints.join(classes, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    return rows.join(rooted.select("print", "root").join(least, "root"), "print") \
        .select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return fingerprint_classes(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
