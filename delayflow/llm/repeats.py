"""Exact removal of passages that occur more than once, by blockwise sorting of suffixes with a difference cover.

Every suffix is compared to a depth of ``length`` bytes, which is all that decides whether a passage of that length
repeats. Three steps keep the number of suffixes that are ever sorted small and each sort bounded:

1. Texts are cut where their content says so. Of equal stretches only one goes on; the others are known to repeat.
2. The cover sample: positions whose place modulo a period lies in a difference cover. Any two suffixes have a pair
   of sampled positions at the same short distance, so two suffixes can only agree if those samples tie. Samples are
   dealt into buckets by hash, and each bucket is sorted on its own.
3. Only suffixes close before a tied sample can repeat. They too are dealt into buckets and sorted one by one.

Texts are dealt into blocks of a few megabytes. A block asks each bucket in one row and is answered in one row, with
places packed as arrays. Strings are compared by hashes of 56 bits beside the bits that choose the bucket.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayflow.llm.packing import parts_for, planes, unplaned
from delayflow.llm.textarrays import RollingHash, flat_bytes

# Perfect difference covers: every distance modulo the period is the difference of two members.
COVERS = {
    7: [0, 1, 3],
    31: [1, 5, 11, 24, 25, 27],
    133: [0, 1, 3, 12, 20, 34, 38, 81, 88, 94, 104, 109],
}
LENGTH = 200
BLOCK_BYTES = 3 << 20
BUCKET_BYTES = 32 << 20
CUT_WINDOW, CUT_BITS = 16, 7  # a cut about every 128 bytes
ASKED = "bucket long, block long, places binary, marks binary"
ANSWERED = "block long, places binary, chosen binary"


def ask(block: int, place: np.ndarray, marks: np.ndarray, buckets: int, width: int) -> pa.Table:
    """Rows that ask each bucket which of ``marks`` occur more than once, by ``width`` bytes of each.

    What a block has more than twice is known to repeat: two of them go to the bucket as they are, the others without
    their mark, so that a frequent string costs its bucket little.
    """
    order = np.argsort(marks, kind="stable")
    new = np.flatnonzero(np.diff(marks[order], prepend=~marks[order[:1]]))
    size = np.diff(new, append=len(order))
    known = np.zeros(len(marks), bool)
    known[order[np.arange(len(order)) - np.repeat(new, size) > 1]] = True
    bucket = (((marks >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)).astype(np.int64) * 2 + known
    order = np.argsort(bucket, kind="stable")
    bucket, place, marks = bucket[order], place[order].astype(np.uint32), marks[order]
    cuts = np.flatnonzero(np.diff(bucket, prepend=-1)).tolist()
    spans = list(zip(cuts, [*cuts[1:], len(bucket)]))
    low = np.ascontiguousarray(marks).view(np.uint8).reshape(-1, 8)[:, :width]
    return pa.table({
        "bucket": pa.array(bucket[cuts] // 2, pa.int64()), "block": pa.array([block] * len(cuts), pa.int64()),
        "places": pa.array([planes(np.diff(place[a:b], prepend=np.uint32(0))) for a, b in spans], pa.binary()),
        "marks": pa.array([b"" if bucket[a] % 2 else low[a:b].tobytes() for a, b in spans], pa.binary())})


def answer(width: int):
    """Sort one bucket and tell each block which places repeat, and which one of each kind was chosen."""
    def sort_bucket(asked: pa.Table) -> pa.Table:
        asked = asked.sort_by([("block", "ascending"), ("marks", "ascending")])  # the same choice on every run
        sizes = [len(x.as_py()) // width for x in asked["marks"]]
        every = np.zeros((sum(sizes), 8 if width > 4 else 4), np.uint8)
        every[:, :width] = np.frombuffer(b"".join(asked["marks"].to_pylist()), np.uint8).reshape(-1, width)
        every = every.view(np.uint64 if width > 4 else np.uint32).ravel()
        order = np.argsort(every, kind="stable")
        new = np.ones(len(every), bool)
        new[1:] = every[order[1:]] != every[order[:-1]]
        first = np.flatnonzero(new)
        size = np.diff(first, append=len(every))
        repeats, chosen = np.zeros(len(every), bool), np.zeros(len(every), bool)
        repeats[order] = np.repeat(size > 1, size)
        chosen[order[first]] = True
        places, picks, begin = [], [], 0
        for data, n in zip(asked["places"], sizes):
            place = np.cumsum(unplaned(data.as_py(), np.uint32), dtype=np.uint32)
            pick = np.zeros(len(place), bool)
            if n:
                keep = repeats[begin:begin + n]
                place, pick, begin = place[keep], chosen[begin:begin + n][keep], begin + n
            places.append(planes(np.diff(place, prepend=np.uint32(0))))
            picks.append(np.packbits(pick).tobytes())
        return pa.table({"block": asked["block"], "places": pa.array(places, pa.binary()),
                         "chosen": pa.array(picks, pa.binary())})

    return sort_bucket


def answered(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The places of a block that repeat, and which of them were chosen."""
    places, chosen = [np.zeros(0, np.int64)], [np.zeros(0, bool)]
    for data, picks in zip(rows["places"], rows["chosen"]):
        place = np.cumsum(unplaned(data.as_py(), np.uint32), dtype=np.uint32)
        places.append(place.astype(np.int64))
        chosen.append(np.unpackbits(np.frombuffer(picks.as_py(), np.uint8), count=len(place)).astype(bool))
    return np.concatenate(places), np.concatenate(chosen)


def covered(n: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in one of the stretches."""
    edges = np.zeros(n + 1, np.int32)
    np.add.at(edges, np.clip(begin, 0, n), 1)
    np.add.at(edges, np.clip(end, 0, n), -1)
    return np.cumsum(edges[:-1]) > 0


class Block:
    """The texts of one block as one row of bytes, with the stretches that their content cuts them into."""

    def __init__(self, rows: pa.Table, length: int):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])  # places mean the same every time
        self.number = rows["block"][0].as_py() if len(rows) else 0
        self.raw, self.offsets = flat_bytes(self.rows["text"].combine_chunks())
        self.hash, n = RollingHash(self.raw), len(self.raw)
        sizes = np.diff(self.offsets)
        self.text_end = np.repeat(self.offsets[1:], sizes)
        self.starts = np.arange(n) + length <= self.text_end  # a whole passage begins here
        cut = np.zeros(n, bool)
        if n >= CUT_WINDOW:
            sums = self.hash.sums
            window = (sums[CUT_WINDOW:] - sums[:-CUT_WINDOW]) * self.hash.down[:n - CUT_WINDOW + 1]
            cut[:len(window)] = (window >> np.uint64(64 - CUT_BITS)) == 0
        cut[self.offsets[:-1][sizes > 0]] = True
        self.cuts = np.flatnonzero(cut & self.starts)
        self.cut_ends = np.minimum(np.append(self.cuts[1:], n), self.text_end[self.cuts] - length + 1)

    def stretches(self, cuts: np.ndarray) -> np.ndarray:
        """The starts in the stretches that begin at ``cuts``."""
        return covered(len(self.raw), cuts, self.cut_ends[np.searchsorted(self.cuts, cuts)])

    def open_starts(self, stretches: pa.Table) -> np.ndarray:
        """All starts but those of stretches for which another copy was chosen."""
        repeated, chosen = answered(stretches)
        return self.starts & ~self.stretches(np.setdiff1d(repeated, repeated[chosen]))


def strip_repeats(docs: DataFrame, doc_id: str, text: str, length: int = LENGTH) -> DataFrame:
    """Find each byte covered by a string of ``length`` bytes that also begins anywhere else in the corpus.

    Per row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` of what is left, and ``spans``, the
    removed stretches as (begin, end) in UTF-8 bytes. Overlapping occurrences count; strings never cross from one
    text to the next and are judged on the texts as given. Null texts count as empty. Every row gets one row, and
    repeated rows count as occurrences of each other. Other input columns are left out.
    """
    period = max(p for p in COVERS if p <= max(7, length * 2 // 3))
    in_cover = np.isin(np.arange(period), COVERS[period])
    sample = length - period + 1
    buckets = parts_for(docs, text, BUCKET_BYTES)
    id_type = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(
        F.pmod(F.xxhash64(doc_id, F.octet_length(text)), F.lit(parts_for(docs, text, BLOCK_BYTES))).alias("block"),
        F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def ask_stretches(rows: pa.Table) -> pa.Table:
        block = Block(rows, length)
        marks = block.hash.of(block.cuts, block.cut_ends + length - 1)
        return ask(block.number, block.cuts, marks, buckets, 7)

    def ask_samples(rows: pa.Table, stretches: pa.Table) -> pa.Table:
        block = Block(rows, length)
        edges = np.flatnonzero(np.diff(block.open_starts(stretches), prepend=False, append=False))
        near = covered(len(block.raw), edges[::2], edges[1::2] + period - 1)
        at = np.flatnonzero(near & np.resize(in_cover, len(near)))
        at = at[at + sample <= block.text_end[at]]
        return ask(block.number, at, block.hash.of(at, at + sample), buckets, 4)

    def ask_starts(rows: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(rows, length)
        is_sample = found["sampled"].to_numpy()
        tied, _ = answered(found.filter(pa.array(is_sample)))
        near = covered(len(block.raw), tied - period + 1, tied + 1)
        at = np.flatnonzero(near & block.open_starts(found.filter(pa.array(~is_sample))))
        return ask(block.number, at, block.hash.of(at, at + length), buckets, 7)

    def cut_out(rows: pa.Table, found: pa.Table) -> pa.Table:
        block = Block(rows, length)
        is_start = found["sampled"].to_numpy()
        single, _ = answered(found.filter(pa.array(is_start)))
        repeats = block.stretches(answered(found.filter(pa.array(~is_start)))[0])
        repeats[single] = True
        edges = np.flatnonzero(np.diff(repeats, prepend=False, append=False))
        gone = covered(len(block.raw), edges[::2], edges[1::2] + length - 1)
        spans, hashes = [], []
        for begin, end in zip(block.offsets, block.offsets[1:]):
            mine = gone[begin:end]
            cuts = np.flatnonzero(np.diff(mine, prepend=False, append=False)).tolist() if len(mine) else []
            spans.append([{"begin": a, "end": b} for a, b in zip(cuts[::2], cuts[1::2])])
            hashes.append(hashlib.sha256(block.raw[begin:end][~mine] if cuts else block.raw[begin:end]).hexdigest())
        return pa.table({"doc_id": block.rows["doc_id"], "n_bytes": np.diff(block.offsets), "kept_sha256": hashes,
                         "spans": pa.array(spans, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())])))})

    def answers(asked: DataFrame, width: int, sampled: bool) -> DataFrame:
        return asked.groupBy("bucket").applyInArrow(answer(width), ANSWERED).withColumn("sampled", F.lit(sampled))

    def each(found: DataFrame, work, schema: str) -> DataFrame:
        return texts.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(work, schema)

    stretches = answers(texts.groupBy("block").applyInArrow(ask_stretches, ASKED), 7, False)
    samples = answers(each(stretches, ask_samples, ASKED), 4, True)
    starts = answers(each(stretches.unionByName(samples), ask_starts, ASKED), 7, True)
    results = each(stretches.unionByName(starts), cut_out, f"doc_id {id_type}, n_bytes long, kept_sha256 string, "
                                                           "spans array<struct<begin: long, end: long>>")
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["begin"])
    return results.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                          "kept_sha256", "spans")


def document_repeats(spark, data_dir: str) -> DataFrame:
    """What is left of each document once every repeated passage of 200 bytes is gone."""
    return strip_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text")
