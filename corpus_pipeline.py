"""Prepare a document corpus for training, stage by stage.

Each stage takes the documents that the one before kept. All but the last keep
the table's columns; the last gives the documents in training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bastion.llm.decontaminate import drop_contaminated
from bastion.llm.language import keep_known_language
from bastion.llm.mixing import training_order
from bastion.llm.secrets import mask_secrets
from bastion.llm.shared import read_table, stored
from bastion.llm.simhash import keep_one_of_each


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in no language: null texts and texts without a letter."""
    return keep_known_language(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_each(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mask the secrets in every text; all documents stay."""
    return mask_secrets(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources to their weights and sort the documents as training reads them."""
    return training_order(docs)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("decontamination", decontaminated),
    ("secrets", without_secrets),
    ("mixing", mixed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the folder's documents; each result is written to the shared folder and read again."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
