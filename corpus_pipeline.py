"""Prepares a document table for training a language model, stage by stage.

Every stage takes the documents that the one before kept and returns those it
keeps, with the same columns; the last one adds their tokens.  Each result is
written as Parquet in the shared checkpoint folder and read again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm import bpe, decontamination, language_id, line_dedup, simhash
from freshet.llm.storage import stored
from freshet.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a letter, whose language can't be told, and name the language of those that have none.

    A table without any named language keeps its documents as they are; null ids and repeated rows stay.
    """
    profiles = language_id.learn_profiles(docs)
    found = language_id.identify("text", profiles)["language"]
    named = docs.withColumn("lang", F.coalesce("lang", F.nullif(found, F.lit(language_id.UNDETERMINED))))
    return named.where(F.col("text").rlike("\\p{L}"))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete passages that an earlier document has; a document of which no word is left goes."""
    left = line_dedup.remove_repeated_blocks(docs)
    left = left.where("removed_lines = 0 or text rlike '[^ \\\\t\\\\n\\\\x0B\\\\f\\\\r]'")
    changed = F.when(F.col("removed_lines") > 0, F.length("text").cast("bigint")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", changed).select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies; repeated rows become one."""
    groups = simhash.simhash_groups(docs)
    # ids in a struct are never null, so one shuffle of the texts by them serves both steps
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.struct("doc_id").alias("_id")).distinct()
    kept = docs.withColumns({"_id": F.struct("doc_id"), "_hash": F.xxhash64("text")}).join(first, "_id", "left_semi")
    return kept.dropDuplicates(["_id", "_hash"]).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in which a benchmark item is found, whole or edited; rows with the same id, null ones included, go together."""
    leaks = decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))
    found = leaks.select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, docs["doc_id"].eqNullSafe(found["_found"]), "left_anti")


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's token ids, their number and the text that they decode to.

    The tokenizer file is ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    """
    vocabulary = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    lexicon = bpe.compile_lexicon(vocabulary, bpe.frequent_words(docs))
    coded = docs.withColumn("tokens", bpe.encode("text", vocabulary, lexicon))
    return coded.withColumns({"n_tokens": F.size("tokens").cast("bigint"), "decoded": bpe.decode("tokens", vocabulary)})


STAGES = [
    ("language identification", known_language),
    ("line deduplication", without_repeated_passages),
    ("near-duplicate removal", without_near_copies),
    ("benchmark decontamination", without_benchmark_items),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the whole ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
