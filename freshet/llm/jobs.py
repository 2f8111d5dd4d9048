"""Named jobs on text tables: each reads whole tables from a folder and returns its full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm import (bpe, decontamination, html_text, jaccard_join, language_id, language_model, line_dedup, quality_rules,
                         simhash)
from freshet.llm.personal_data import BASE, listed, personal_data
from freshet.llm.url_rules import apply_rules
from freshet.sources.tables import read_table

#: Host, path and verdict of the rules that pages are judged by.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
             ("com", "/de/", "block")]


def _fold(parts: int) -> Column:
    """Whether a document is held out: its id falls into the third of ``parts`` folds."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with the words that they cover and how much of the item is there."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return decontamination.find_leaks(docs, read_table(spark, data_dir, "benchmark", ["item_id", "text"]))


def text_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log10 probability of every document by a hidden Markov model and by word frequencies."""
    return language_model.score_texts(read_table(spark, data_dir, "documents", ["doc_id", "text"]), _fold(7))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the smallest id in its group of near copies."""
    found = simhash.simhash_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
    return found.withColumn("fingerprint", simhash.hex_fingerprint("fingerprint"))


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, all spans, and a digest of the basic kinds' spans."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"]).select("doc_id", personal_data("text").alias("found"))
    kinds = F.col("found.kind")
    counts = [F.size(F.array_remove(kinds, k)) for k in BASE]
    counts = [(F.size(kinds) - others).cast("bigint").alias(f"n_{k}") for k, others in zip(BASE, counts)]
    base = F.filter("found", lambda x: x["kind"].isin(*BASE))
    return docs.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed("found").alias("spans"))


def tokenize_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document, decode it again, and return the number of tokens and digests of both.

    ``tokenizer`` is a tokenizer file; by default ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR.
    """
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    vocabulary = bpe.Vocabulary(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    lexicon = bpe.compile_lexicon(vocabulary, bpe.frequent_words(docs))
    coded = docs.select("doc_id", bpe.encode("text", vocabulary, lexicon).alias("ids"))
    return coded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, data_dir, "pages", ["page_id", "url", "html"])
    text = html_text.main_text("html", html_text.learn_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def remove_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return line_dedup.remove_repeated_blocks(read_table(spark, data_dir, "documents", ["doc_id", "text"]))


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether to keep it, by fixed limits and by learned rules."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    rules = quality_rules.learn_rules(quality_rules.labelled_statistics(docs, labels))
    counted = docs.select("doc_id", quality_rules.statistics("text").alias("counts"))
    failed = F.expr("counts.n_words < 50 or 100 * counts.n_repeat_words > 50 * counts.n_words")
    shown = [f"counts.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return counted.select("doc_id", *shown, failed.alias("base_failed"), (~failed & quality_rules.verdict(rules)).alias("kept"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learned from those that aren't held out."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"]).withColumn("held_out", _fold(4))
    profiles = language_id.learn_profiles(docs.where("not held_out"))
    found = docs.select("doc_id", "held_out", language_id.identify("text", profiles).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def judge_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, matching rule and verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return apply_rules(read_table(spark, data_dir, "pages", ["page_id", "url"]), rules).drop("url")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of shingles of every document and the smallest id in its group of similar ones."""
    return jaccard_join.similar_groups(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
