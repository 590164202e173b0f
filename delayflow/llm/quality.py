"""Quality rules: per-text counts, and lines that too many documents of one host share.

Built from SQL functions only. Lines that recur across a host (menus, notices, templates) are taken out, and a
document that has too little left is rejected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def repeated_words(words: Column, size: int = 3) -> Column:
    """How many words stand in a window of ``size`` words that occurs twice or more in the same text.

    Windows are compared by 64-bit hashes. Equal ones are found by sorting, so the work does not grow with the
    square of the text's length.
    """
    def covered(windows: Column) -> Column:
        twice = F.filter(windows, lambda w, i: (w["hash"] == F.get(windows, i - 1)["hash"])
                         | (w["hash"] == F.get(windows, i + 1)["hash"]))
        starts = F.sort_array(F.transform(F.filter(twice, lambda w: w.isNotNull()), lambda w: w["at"]))
        return bind(starts, lambda s: F.aggregate(
            F.transform(s, lambda at, i: F.least(F.lit(size), F.coalesce(F.get(s, i + 1) - at, F.lit(size)))),
            F.lit(0), lambda total, n: total + n))

    def count(w: Column) -> Column:
        places = F.sequence(F.lit(0), F.size(w) - size)
        hashes = F.transform(places, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(size)]))
        return bind(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(
            bind(F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at")))), covered)))

    return F.when(F.size(words) <= size, 0).otherwise(bind(words, count)).cast("long")


def text_counts(docs: DataFrame, text: str) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed; a null text has no words."""
    lines = F.filter(F.split(F.coalesce(F.col(text), F.lit("")), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumn("_words", words(F.col(text))).withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[^#*$%&|<>]+", "")).cast("long"),
        "n_dup_lines": bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")),
    }).drop("_words")
    return counted.withColumn("base_failed", (F.col("n_words") < 50)
                              | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))


def normalised_lines(text: Column) -> Column:
    """A hash of each line of a text without regard to case, digits and blanks at its ends; null for blank lines."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[0-9]+", "0")
    trimmed = F.transform(F.split(plain, "\n"), lambda line: F.btrim(line, F.lit(" \t\r\x0b\x0c")))
    return F.transform(trimmed, lambda line: F.when(line != "", F.xxhash64(line)))


def without_lines(text: Column, places: Column) -> Column:
    """``text`` without the lines at ``places`` (from 1, ascending): the stretches between them, joined."""
    def stretches(lines: Column, edges: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(edges) - 1), lambda i: F.slice(
            lines, F.get(edges, i - 1) + 1, F.get(edges, i) - F.get(edges, i - 1) - 1))

    return bind(F.split(text, "\n"), lambda lines: F.array_join(F.flatten(bind(
        F.concat(F.array(F.lit(0)), places, F.array(F.size(lines) + 1)), lambda edges: stretches(lines, edges))), "\n"))


def judge(docs: DataFrame, doc_id: str, text: str, host: str, most_documents: int = 6,
          least_left: float = 0.3) -> DataFrame:
    """Counts and verdict for every row: ``kept`` is false if the counts fail or shared lines leave too little.

    A line is shared if more than ``most_documents`` documents of its host have it, however large the host is; copies
    of one text count each. ``kept_text`` is the text without its shared lines. A document is depleted if less than
    ``least_left`` of its words stand in other lines. A null host is a host of its own; a null text has no lines and fails.
    Every row gets exactly one row, repeated ids included.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(host), F.lit("")).alias("host"),
                       F.coalesce(F.col(text), F.lit("")).alias("text"))
    keyed = rows.withColumn("key", F.unhex(F.md5("text")))
    texts = keyed.select("host", "key", normalised_lines(F.col("text")).alias("lines")) \
        .groupBy("host", "key").agg(F.any_value("lines").alias("lines"), F.count(F.lit(1)).alias("n"))
    lines = texts.select("host", "key", F.posexplode("lines").alias("at", "line")).where("line is not null")
    shared = texts.select("host", "n", F.explode(F.array_compact(F.array_distinct("lines"))).alias("line")) \
        .groupBy("host", "line").agg(F.sum("n").alias("n")).where(F.col("n") > most_documents).select("host", "line")
    removed = lines.join(shared, ["host", "line"]).groupBy("host", "key").agg(
        F.sort_array(F.collect_list(F.col("at") + 1)).alias("places"))
    judged = text_counts(keyed, "text").join(removed, ["host", "key"], "left") \
        .withColumn("kept_text", F.when(F.col("places").isNull(), F.col("text"))
                    .otherwise(without_lines(F.col("text"), F.col("places")))) \
        .withColumn("n_shared_words", F.when(F.col("places").isNull(), F.lit(0))
                    .otherwise(F.col("n_words") - F.size(words(F.col("kept_text")))).cast("long"))
    left = F.col("n_words") - F.col("n_shared_words") >= least_left * F.col("n_words")
    return judged.withColumn("kept", ~F.col("base_failed") & left).drop("host", "key", "text", "places")


def document_quality(spark, data_dir: str) -> DataFrame:
    """Counts, verdict and text without shared lines for every document; its source is the host."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text", "source") \
        .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                "n_shared_words", "kept_text")
