"""From raw documents to balanced training shards, one stage after the other.

``STAGES`` lists the stages as (name, function).  Each function takes
(spark, docs, data_dir) and returns the documents it keeps, with their columns;
the last returns the shard and slot of every document.  ``run`` applies them to
the table ``documents``, with every result written as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm import corpus, jaccard, language, mixing, sharding, templates
from churnlake.llm.storage import discard_table, write_table
from churnlake.sources.tables import read_table

def whole_row() -> Column:
    """All columns of a document as one, safe from clashing names."""
    return F.struct("*").alias("row")


def row_key() -> Column:
    """Stands for a row's id where ids may be missing or shared by different texts."""
    return F.xxhash64("doc_id", "text")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents whose language cannot be told: no text, no letters, or no confident prediction."""
    model = language.fit_language_model(docs.where(~corpus.held_out(F.col("doc_id"))))
    return language.keep_identified(docs, model)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one of repeated rows; those without words stay."""
    groups = jaccard.near_duplicate_groups(docs.select(row_key().alias("doc_id"), "text"), width=5, percent=80)
    chosen = groups.where("doc_id = component_id").select(F.col("doc_id").alias("key")).distinct()
    found = docs.select(row_key().alias("key"), F.col("doc_id").alias("id"), whole_row()).join(chosen, "key", "left_semi")
    return found.dropDuplicates(["key", "id"]).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item, verbatim or re-parameterised; those without text stay."""
    return templates.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that the sources reach their target weights.

    Every document stays once; half as many words again go to the sources by
    weight, as second copies.
    """
    keyed = docs.select(row_key().alias("doc_id"), "text", "source")
    taken = mixing.words_taken(mixing.mix_sources(keyed, weights=(3, 1, 2), share=1.5, most=2.0, base=1.0))
    passes = taken.groupBy(F.col("doc_id").alias("key")).agg((F.sum("taken") / F.greatest(F.sum("size"), F.lit(1))).alias("passes"))
    draw = F.pmod(F.xxhash64("key", F.lit("copies")), F.lit(1_000_000)) / 1_000_000
    copies = F.greatest(F.floor(F.col("passes") + draw), F.lit(1))
    rows = docs.select(row_key().alias("key"), whole_row()).join(passes, "key")
    return rows.select("row", F.explode(F.sequence(F.lit(1).cast("long"), copies))).select("row.*")


def shard_evenly(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The shard and slot of every document; copies of a text share a shard where the counts allow."""
    link = F.when(F.col("text").isNotNull(), F.md5(F.col("text").cast("binary")))
    return sharding.balanced_shards(docs, link, corpus.SHARDS).select("doc_id", "shard", "slot")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_by_weight),
    ("sharding", shard_evenly),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of ``data_dir``.

    A stage's table is deleted once the next one is written; the last stays.
    """
    docs, read = read_table(spark, data_dir, "documents"), None
    for name, stage in STAGES:
        result = stage(spark, docs, data_dir)
        written = write_table(result, name)
        if read:
            discard_table(spark, read)
        docs, read = spark.read.schema(result.schema).parquet(written), written
    return docs
