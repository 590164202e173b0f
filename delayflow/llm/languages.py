"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent character n-grams, most frequent first. A text is given the
language whose profile needs the least rearranging to become the text's own list: the out-of-place distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayflow.llm.textarrays import slices

UNKNOWN = "und"
PROFILE_SIZE = 300
DOCUMENTS_PER_LANGUAGE = 4000
GRAM_SLICE_BYTES = 1 << 17  # a character takes part in three n-grams of eight bytes


def gram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Character n-grams of one to three letters of several texts, each packed into one integer.

    Case is ignored and every run of characters other than letters counts as one space. Text ``i`` owns
    ``codes[offsets[i]:offsets[i + 1]]``; a text without letters owns none.
    """
    texts = pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), ""))
    sizes = pc.utf8_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    letter = np.fromiter((chr(c).isalpha() for c in range(0x3000)), bool, 0x3000)
    points = np.frombuffer("".join(texts.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    is_letter = letter[np.minimum(points, len(letter) - 1)]
    far = np.flatnonzero(points >= len(letter))
    kinds, kind = np.unique(points[far], return_inverse=True)
    is_letter[far] = np.fromiter((chr(c).isalpha() for c in kinds.tolist()), bool, len(kinds))[kind]
    keep = is_letter.copy()
    keep[1:] |= is_letter[:-1] & (owner[1:] == owner[:-1])  # the first of each run of other characters
    chars, owner = np.where(is_letter, points, 32)[keep], owner[keep]
    n = len(chars)
    codes, owners = [chars[chars != 32]], [owner[chars != 32]]
    for size in (2, 3):
        if n >= size:
            code = sum(chars[i:n - size + 1 + i] << (21 * i) for i in range(size))
            whole = owner[size - 1:] == owner[:n - size + 1]
            codes.append(code[whole])
            owners.append(owner[:n - size + 1][whole])
    code, owner = np.concatenate(codes), np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return code[order], np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=len(sizes)))]).astype(np.int64)


def _count_grams(batches):
    """Count n-grams per language within each slice, so that only sums are shuffled."""
    for batch in batches:
        for part in slices(batch, "text", GRAM_SLICE_BYTES):
            codes, offsets = gram_codes(part.column("text"))
            names, which = np.unique(np.array(part.column("lang").to_pylist(), object).astype(str), return_inverse=True)
            owner = np.repeat(which, np.diff(offsets))
            for i, name in enumerate(names):
                grams, counts = np.unique(codes[owner == i], return_counts=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([name] * len(grams), pa.string()), pa.array(grams), pa.array(counts, pa.int64())],
                    ["lang", "gram", "n"])


def learn_profiles(labelled: DataFrame, text: str, label: str, size: int = PROFILE_SIZE,
                   documents: int = DOCUMENTS_PER_LANGUAGE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, most frequent first.

    Learns from whole texts of about ``documents`` rows of each label, chosen by a hash of the text; rows with a
    null text or label are left out. The result is bounded by the number of labels.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(label).alias("lang")).dropna()
    found = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()
    if not found:
        return {}
    shares = F.create_map(*[F.lit(x) for row in found for x in (row["lang"], 1e6 * documents / row["n"])])
    sample = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.element_at(shares, F.col("lang")))
    counts = sample.select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, n long") \
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    ranked = counts.withColumn("rank", F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(ranked.select("lang", "rank", "gram").collect()):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def predict(profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
    """A column function giving ``struct<lang, score>`` for a text.

    ``score`` is 1 for a text whose n-grams stand in the language's own order and 0 for one that shares none of
    them. A text that is null or has no letter, and every text if no language was learned, gives ``und`` and 0.
    Of equally near languages the first in alphabetical order is given.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for n in names for g in profiles[n]], np.int64))
    ranks = np.full((len(names), len(known) + 1), -1, np.int64)  # the last column stands for n-grams of no profile
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def nearest(grams: np.ndarray) -> tuple[str, float]:
        if not len(grams) or not names:
            return UNKNOWN, 0.0
        values, counts = np.unique(grams, return_counts=True)
        top = values[np.argsort(-counts, kind="stable")[:size]]
        at = np.minimum(np.searchsorted(known, top), len(known) - 1)
        theirs = ranks[:, np.where(known[at] == top, at, len(known))]
        moved = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(top)))).sum(axis=1)
        best = int(np.argmin(moved))
        return names[best], float(1 - moved[best] / (size * len(top)))

    @F.arrow_udf("struct<lang: string, score: double>")
    def language(texts: pa.Array) -> pa.Array:
        found = []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", GRAM_SLICE_BYTES):
            codes, offsets = gram_codes(part.column("text"))
            found += [nearest(codes[a:b]) for a, b in zip(offsets, offsets[1:])]
        return pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()),
                                           pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return language


def held_out(doc_id: str) -> Column:
    """A third of all documents, chosen by a checksum of the id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark, data_dir: str) -> DataFrame:
    """The language of every document, learned from the two thirds that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    profiles = learn_profiles(docs.where(~held_out("doc_id")), "text", "lang")
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), predict(profiles)("text").alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
