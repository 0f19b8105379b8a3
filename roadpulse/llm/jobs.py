"""The corpus operators over whole tables: ``(spark, tables_dir) -> DataFrame``.

Texts, spans and archives stay with the operators; these jobs return one
compact row per document, page or search result, with digests in place of
texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import (
    bpe,
    contamination,
    jaccard,
    lines,
    mixing,
    neighbours,
    page_text,
    phrases,
    quality,
    repeats,
    url_filter,
    warc,
)
from roadpulse.sources.tables import read_table


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's token ids and the text they decode to, as counts and SHA-256 digests.

    The tokenizer is ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``, or the file given.
    """
    file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokens = bpe.tokenize_documents(read_table(spark, tables_dir, "documents"), file)
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a weighted mix of the sources takes of every document."""
    mixed = mixing.mix_documents(read_table(spark, tables_dir, "documents"))
    return mixed.select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        F.aggregate("_takes", F.lit(0).cast("long"), lambda words, take: words + take["words"]).alias("taken"),
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality measurements, failure bits and verdict."""
    ledger = quality.quality_ledger(read_table(spark, tables_dir, "documents"))
    return ledger.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality.rejected("base").alias("base_failed"),
        (~quality.rejected()).alias("kept"),
        "failure_bits",
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed: by the rule list, else by rules mined from labels."""
    return url_filter.judge_urls(
        read_table(spark, tables_dir, "pages"), read_table(spark, tables_dir, "labels")
    )


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    articles = page_text.extract_pages(read_table(spark, tables_dir, "pages"))
    return articles.withColumn("n_chars", F.char_length("text").cast("long"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to web archives and read back: payload size, digest and record type."""
    pages = read_table(spark, tables_dir, "pages")
    records = warc.read_archives(spark, warc.write_archives(pages))
    kind = pages.schema["page_id"].dataType
    return records.select(
        F.col("page_id").cast(kind).alias("page_id"),
        "payload_bytes",
        F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"),
        F.col("refers_to").cast(kind).alias("refers_to"),
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates: 4-word shingles, similarity 0.85 or more."""
    return jaccard.near_duplicates(read_table(spark, tables_dir, "documents"), width=4, percent=85)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that also start earlier."""
    left = repeats.remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without later copies of repeated line runs."""
    left = lines.remove_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return left.select("document.doc_id", "n_removed", "n_runs", F.sha2("document.text", 256).alias("kept_sha256"))


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, by inner product."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def document_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 phrases whose words most attract each other."""
    return phrases.collocations(read_table(spark, tables_dir, "documents").select("lang", "text"))


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands in benchmark texts, and in which ones."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = contamination.find_benchmark(docs, read_table(spark, tables_dir, "benchmark"))
    items = F.array_compact(F.array_distinct("matches.item_id"))
    n_hit = contamination.words_covered(F.col("matches"))
    return found.select(
        "document.doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(items.cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.size("matches") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).cast("long").alias("longest_match"),
    )
