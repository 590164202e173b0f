"""From raw documents to mixed, sharded training text, one stage after the other.

Each stage takes all documents that the one before kept. Stages are written as Parquet in the session's shared
folder and read again, so a lost executor costs one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayflow.llm import languages, leaks, mixing, neardup, ring
from delayflow.session import run_folder

SHARDS = 16


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language found in the text; documents in no known language go."""
    labelled = spark.read.parquet(f"{sf_dir}/documents.parquet").where(~languages.held_out("doc_id"))
    # Spark would work out a deterministic function twice, for the column and for the filter.
    found = languages.predict(languages.learn_profiles(labelled, "text", "lang")).asNondeterministic()
    return docs.withColumn("lang", found("text")["lang"]).where(F.col("lang") != languages.UNKNOWN)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates, the one with the least id; of repeated ids, any one of it.

    Documents are told apart by their texts, so ids may be missing or repeated. Null texts are all kept.
    """
    keyed = docs.withColumns({"_key": F.unhex(F.md5("text")), "_row": F.xxhash64(*docs.columns)})
    texts = keyed.where("_key is not null")
    classes = neardup.text_classes(texts.select(F.col("_key").alias("key"), "text")).select("key", "root")
    least = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("_row").alias("row"), "key"))
    kept = texts.select(F.col("_key").alias("key"), "doc_id", "_row").join(classes, "key", "left") \
        .groupBy(F.coalesce("root", "key").alias("root")).agg(least.alias("kept")).select("kept.*")
    same = F.expr("docs._key = kept.key and docs._row = kept.row and docs.doc_id <=> kept.doc_id")
    one = texts.alias("docs").join(kept.alias("kept"), same, "left_semi").dropDuplicates(["_key"])
    return one.unionByName(keyed.where("_key is null")).drop("_key", "_row")


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return leaks.with_leaks(docs, "text", benchmark, "item_id", "text", "_leaks").where("size(_leaks) = 0") \
        .drop("_leaks")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Read each branch to its target weight: a document comes as often as its branch's budget reads it."""
    levels = {"domain": mixing.domain(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    mixed = mixing.mix(docs, "doc_id", "text", levels, mixing.WEIGHTS)
    return mixed.where("n_copies > 0").withColumn("n_copies", F.explode(F.expr("sequence(1, n_copies)"))) \
        .drop("n_copies")


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document and its place there."""
    return ring.assign_shards(docs, "doc_id", SHARDS)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the result has their columns, ``shard`` and ``slot``."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
