"""The corpus jobs: each takes (spark, data_dir) and covers its whole table.

``data_dir`` holds the Parquet tables ``documents`` (doc_id, text, lang, source,
n_chars), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding, label).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm import article, jaccard, language, licenses, mixing, quality, sharding, templates, toxicity, url_rules, vectors
from churnlake.sources.tables import read_table

#: Host, path prefix and verdict of each URL rule.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
SHARDS = 40
GOOD_QUALITY = 0.3
TOXIC = 0.7


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents, by checksum of the id, that models never learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot; equal texts share a shard where the row counts allow."""
    docs = read_table(spark, data_dir, "documents")
    facts = docs.select("doc_id", F.when(F.col("text").isNotNull(), F.concat_ws(":", F.md5(F.col("text").cast("binary")), F.crc32(F.col("text").cast("binary")), text_bytes(F.col("text")))).alias("link"))
    placed = sharding.balanced_shards(facts, F.col("link"), SHARDS)
    parts = F.split("link", ":")
    return placed.select(
        "doc_id", (F.coalesce(F.get(parts, F.lit(2)).cast("long"), F.lit(0)) + 16).alias("size"), F.get(parts, F.lit(1)).cast("long").alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page, without boilerplate and markup."""
    return article.extract_articles(read_table(spark, data_dir, "pages"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 over four-word shingles."""
    return jaccard.near_duplicate_groups(read_table(spark, data_dir, "documents"), width=4, percent=85)


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and signature matches of every document."""
    found = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    starts, base = F.col("phrases.start"), F.col("phrases.label")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    sure = F.greatest(F.when(F.size("phrases") > 0, F.lit(0.6)), F.array_max("matches.confidence"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, F.col("matches.label"))).alias("labels"), sure.alias("score"),
    )


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    pieces = mixing.mix_sources(read_table(spark, data_dir, "documents"), weights=(3, 1, 2), share=1.5, most=2.0)
    return mixing.words_taken(pieces).select("doc_id", "size", "source_size", "target", "taken", "source")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, units or names."""
    return templates.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_language_model(docs.where(~held_out(F.col("doc_id"))))
    return language.identify_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "rejected")


def score_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = quality.fit_quality_model(docs, read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted"))


def group_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of 0.98 or more inside each label."""
    return vectors.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), threshold=0.98)


def score_document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones outside the held-out third."""
    held = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity_model(docs, read_table(spark, data_dir, "labels").where(~held))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held.alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"))
