"""Preparing the documents table for training, stage by stage.

Each stage takes (spark, docs, tables_dir) and works on all documents that the
stage before it kept; its result is written to the cluster's shared folder and
read again.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadpulse.llm import bpe, jaccard, lines, mixing, quality
from roadpulse.llm.staging import staged
from roadpulse.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    ledger = quality.quality_ledger(docs.select("text", F.struct("*").alias("document")), keep=("document",))
    return ledger.where(~quality.rejected()).select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without later copies of line runs; those of which nothing is left go."""
    left = lines.remove_repeated_lines(docs)
    text, n_chars = F.col("document.text"), F.col("document.n_chars")
    counted = F.when(F.col("n_removed") > 0, F.char_length(text)).otherwise(n_chars)
    row = F.col("document").withField("n_chars", counted.cast(docs.schema["n_chars"].dataType))
    return left.where((F.col("n_removed") == 0) | (F.trim(text) != "")).select(row.alias("document")).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates; null ids come last."""
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "key")
    groups = jaccard.duplicate_groups(docs).groupBy("group").agg(F.min(order).alias("first"))
    firsts = staged(groups.select("first.key"), "firsts")
    named = docs.select(jaccard.document_key().alias("key"), F.struct("*").alias("document"))
    return named.join(firsts, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed corpus: a row each time a document is taken."""
    return mixing.mixed_shards(docs)


def tokenize(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids, with the text they decode to."""
    return bpe.tokenize_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("tokenizing", tokenize),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
