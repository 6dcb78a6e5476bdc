"""Prepare a training corpus: from raw documents to shuffled shards.

Documents pass five stages.  Each is written as Parquet and read again as the
input of the next, so a lost executor or a failed stage costs that stage only.
All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlens.llm.decontamination import find_passages
from cohortlens.llm.language import UNKNOWN, held_out, language_of, train
from cohortlens.llm.mixing import mix_to_targets, word_count
from cohortlens.llm.sharding import shuffle_into_shards
from cohortlens.llm.simhash import near_duplicates
from cohortlens.llm.text import read_corpus
from cohortlens.session import checkpoint_dir, materialize


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many more underscores as it takes to be no column of ``docs``."""
    while name in docs.columns:
        name += "_"
    return name


def document_key() -> Column:
    """Id and text hash, which also tell documents apart that have no id or share one."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("mark"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: texts that are null or have no letters."""
    model = train(docs.where(~held_out()).select("doc_id", "text", "lang"))
    if not model.languages:  # nothing to learn from, so nothing to judge by
        return docs
    found = language_of(spark, model)["lang"]
    name = free_name(docs, "found")
    return docs.withColumn(name, found).where(F.col(name) != UNKNOWN).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates.

    Documents without an id come last in their group.
    """
    groups = near_duplicates(docs.select("doc_id", F.xxhash64("text").alias("mark"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "mark")).alias("first")
    kept = groups.groupBy("group").agg(first)
    key = free_name(docs, "key")
    keys = kept.select(F.struct("first.doc_id", "first.mark").alias(key))
    return docs.withColumn(key, document_key()).join(keys, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that contain a passage of a benchmark item."""
    found = find_passages(docs.select(document_key().alias("doc_id"), "text"), read_corpus(spark, source_dir, "benchmark"))
    key = free_name(docs, "key")
    keys = found.select(F.col("doc_id").alias(key)).distinct()
    return docs.withColumn(key, document_key()).join(keys, key, "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat and leave out documents so that every source reaches its target in words."""
    sizes = materialize(docs.select(document_key().alias("doc_id"), "source", word_count(F.col("text")).alias("size")))
    key, copies = free_name(docs, "key"), free_name(docs, "copies")
    taken = mix_to_targets(sizes).where("copies > 0").select(F.col("doc_id").alias(key), F.col("copies").alias(copies))
    keyed = docs.withColumn(key, document_key())
    repeated = keyed.join(taken, key).select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col(copies))).alias(free_name(docs, "copy")))
    return repeated.select(docs.columns)


def deal_into_shards(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Shuffle the documents into 16 shards of equal size; adds ``shard`` and ``slot``."""
    return shuffle_into_shards(docs, "doc_id")


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the documents of the mix with shard and slot.

    Results of the stages go to a new folder below the session's checkpoint folder.
    """
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid4().hex}"
    docs = read_corpus(spark, source_dir)
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
