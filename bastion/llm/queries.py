"""The corpus operators applied to a folder of stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bastion.llm import decontaminate, language, lines, mixing, neighbours, secrets, simhash, substrings, tokens, toxicity, urls
from bastion.llm.shared import read_table


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items and how much of each they hold."""
    return decontaminate.benchmark_matches(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learned from the labels."""
    return toxicity.toxicity_scores(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a weighted mix of the sources takes, in training order."""
    return mixing.mix_plan_in_order(read_table(spark, tables_dir, "documents"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words in passages seen before, and a hash of what stays without them."""
    return substrings.remove_repeats(read_table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth one."""
    return neighbours.nearest(read_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, by profiles learned from the other documents' languages."""
    return language.document_languages(read_table(spark, tables_dir, "documents"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens, by the tokenizer files in the folder that TOKENIZER_DIR names."""
    return tokens.token_counts(read_table(spark, tables_dir, "documents"), os.environ["TOKENIZER_DIR"])


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's URL judged by the longest URL rule that fits it."""
    return urls.judge_urls(read_table(spark, tables_dir, "pages"), urls.RULES)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's fingerprint and the group of near copies that it belongs to."""
    return simhash.duplicate_groups(read_table(spark, tables_dir, "documents"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets every document holds, and where."""
    return secrets.secret_report(read_table(spark, tables_dir, "documents"))


def line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document's lines say of its quality, and whether it is worth keeping."""
    return lines.line_report(read_table(spark, tables_dir, "documents"))
