"""From raw documents to packed training sequences.

Every stage works on what the one before it has kept. All but the last return
the columns of ``documents``; the last says where each piece of each document
lies in the training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tillroll.llm.mixing import mix_documents
from tillroll.llm.near_duplicates import keep_one_of_each
from tillroll.llm.packing import pack_documents
from tillroll.llm.quality import keep_quality_documents
from tillroll.llm.suffixes import without_repeats
from tillroll.operators.lineage import materialise
from tillroll.sources.tables import table_path


def keep_quality(spark: SparkSession, docs: DataFrame,
                 base: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_quality_documents(
        docs, spark.read.parquet(table_path(base, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame,
                         base: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame,
                          base: str) -> DataFrame:
    """Cut passages that a document with a smaller id already holds."""
    return without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame,
                base: str) -> DataFrame:
    """Leave out or repeat documents so that sources meet their weights."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame,
                   base: str) -> DataFrame:
    """Lay the token ids of all documents into training sequences."""
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``base``."""
    docs = spark.read.parquet(table_path(base, "documents"))
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, base))
    return docs
