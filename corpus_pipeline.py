"""Turn a table of documents into training tokens, in five stages.

Each stage takes (spark, docs, folder), where the folder holds the tables ``labels`` and
``benchmark``, and works on what the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from linkgraph.llm.decontamination import without_benchmark_items
from linkgraph.llm.near_copies import first_of_near_copies
from linkgraph.llm.quality_rules import keep_good_documents
from linkgraph.llm.source_mix import mixed_documents
from linkgraph.llm.token_files import read_token_pieces, token_checksums, write_token_files
from linkgraph.session import scratch_path


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, learned from the labels."""
    return keep_good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return first_of_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents in which a benchmark item occurs."""
    return without_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights."""
    return mixed_documents(docs)


def token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token files and return each document's place in them, as read back."""
    path = scratch_path(spark, "corpus-tokens")
    write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return token_checksums(read_token_pieces(spark, path))


STAGES = [
    ("quality rules", quality),
    ("near copies", near_copies),
    ("decontamination", decontamination),
    ("source mix", source_mix),
    ("token files", token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is saved before the next stage."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        path = scratch_path(spark, "corpus-stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return STAGES[-1][1](spark, docs, folder)
