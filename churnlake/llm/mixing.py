"""Mixing sources to target weights in fixed-length blocks of words.

Each source's documents are laid end to end and cut into blocks.  A source's
target becomes a number of slots; a keyed permutation of all slots scatters
them over the output, so the source counts of an output shard are a
multinomial draw that keeps every source's total.  Inside a source a second
permutation turns slot numbers into block numbers, pass after pass, and the
blocks are joined by that number.  Everything is built-in expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions.permutation import permuted
from churnlake.llm.running import running_total
from churnlake.llm.storage import pinned

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 128
OUTPUT_SHARD_SLOTS = 4096
CHUNK = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float, base: float = 0.0) -> DataFrame:
    """Add ``target`` to ``sizes`` (source_key, source_size): one row per source.

    Sources in code-point order take the ``weights`` in turn and split ``share``
    times all words between them; no target exceeds ``most`` times its source,
    and what is cut off goes to the others by weight.  With ``base`` every
    source first gets that many full passes, and only the rest is split.
    """
    by_name, everyone = Window.orderBy("source_key"), Window.partitionBy()
    by_ratio = Window.orderBy("ratio", "source_key").rowsBetween(Window.unboundedPreceding, 0)
    turns = F.array(*[F.lit(float(w)) for w in weights])
    rated = (
        sizes.withColumn("weight", F.get(turns, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
        .withColumn("limit", F.lit(most - base) * F.col("source_size"))
        .withColumn("ratio", F.col("limit") / F.col("weight"))
        .withColumn("all_words", F.sum("source_size").over(everyone) * F.lit(share - base))
        .withColumn("all_weight", F.sum("weight").over(everyone))
    )
    # With the k tightest sources at their limit, the others get this much per unit of weight; the largest value is the fair one.
    open_weight = F.col("all_weight") - F.sum("weight").over(by_ratio)
    level = F.when(open_weight > 1e-9, (F.col("all_words") - F.sum("limit").over(by_ratio)) / open_weight)
    levelled = rated.withColumn("level", level)
    fair = F.greatest(F.max("level").over(everyone), F.col("all_words") / F.col("all_weight"))
    return levelled.withColumn("target", F.lit(base) * F.col("source_size") + F.least(fair * F.col("weight"), "limit")).select("source_key", "source_size", "target")


def mix_sources(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0, base: float = 0.0, seed: int = 0, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Where every piece of every document goes in the mix.

    ``docs`` needs ``doc_id``, ``text`` and ``source``.  Returns one row per
    piece of a document in one block and slot: ``doc_id``, ``source``, ``row``
    (tells rows of a source apart), ``size`` (words of the whole text),
    ``source_size``, ``target``, ``first_word`` and ``n_words`` of the piece,
    and its ``output_shard`` and ``position``.  Both are NULL for a piece that
    the mix leaves out; a text without words has one such piece of 0 words.
    A NULL source is a source of its own, last in order.  Equal input and
    ``seed`` give equal results.
    """
    words = docs.select(
        "doc_id", "source", F.coalesce(F.concat(F.lit("="), "source"), F.lit("~")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64("text").alias("text_hash"),
    )
    words = pinned(words, "word-counts")
    placed = running_total(words, ["source_key"], ["doc_id", "text_hash", "size"], F.col("size"), "start")
    sizes = words.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    block = F.lit(block_words)
    upto = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (
        source_targets(sizes, weights, share, most, base)
        .withColumn("blocks", F.ceil(F.col("source_size") / block))
        .withColumn("slots", F.when(F.col("source_size") > 0, F.round(F.col("target") * F.col("blocks") / F.col("source_size"))).otherwise(0).cast("long"))
        .withColumn("first_slot", F.coalesce(F.sum("slots").over(upto), F.lit(0)))
        .withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
    )
    quotas = pinned(quotas, "quotas")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # fixed, as the few rows here grow many times over
    chunks = quotas.where("slots > 0").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / CHUNK)))).repartition(tasks, "source_key", "chunk")
    slots = chunks.withColumn("slot", F.explode(F.sequence(F.col("chunk") * CHUNK, F.least((F.col("chunk") + 1) * CHUNK, "slots") - 1)))
    output = permuted(F.col("first_slot") + F.col("slot"), F.col("all_slots"), F.lit(seed))
    drawn = permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_key"))
    slots = slots.select("source_key", drawn.alias("block"), output.alias("output"))
    first, last = F.floor(F.col("start") / block), F.floor((F.col("start") + F.greatest("size", F.lit(1)) - 1) / block)
    pieces = placed.withColumn("block", F.explode(F.sequence(first, last)))
    begin = F.greatest(F.col("start"), F.col("block") * block)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block)
    pieces = pieces.withColumn("first_word", begin - F.col("start")).withColumn("n_words", end - begin)
    pieces = pieces.withColumn("block", F.when(F.col("size") > 0, F.col("block")))
    return (
        pieces.join(slots.hint("merge"), ["source_key", "block"], "left")
        .join(quotas.select("source_key", "source_size", "target"), "source_key")
        .select(
            "doc_id", "source", F.col("start_row").alias("row"), "size", "source_size", "target", "first_word", "n_words",
            F.floor(F.col("output") / OUTPUT_SHARD_SLOTS).alias("output_shard"), (F.col("output") % OUTPUT_SHARD_SLOTS).alias("position"),
        )
    )


def words_taken(pieces: DataFrame) -> DataFrame:
    """One row per document row of ``mix_sources``: its sizes, target and ``taken``, the words the mix takes, repeats counted."""
    return (
        pieces.groupBy("doc_id", "source", "row", "size", "source_size", "target")
        .agg(F.coalesce(F.sum(F.when(F.col("output_shard").isNotNull(), F.col("n_words"))), F.lit(0)).alias("taken"))
        .drop("row")
    )
