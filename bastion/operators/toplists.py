"""Frequency top-k lists over alerts.

Counts are partial aggregates (map-side combined), so a source holding a
third of all rows costs one row per map task, not a hot reducer. Ties go to
the value seen first (lowest row_ord). The top-k cut is a
``TakeOrderedAndProject``: every map task keeps only its k best, and the
final rank is numbered over those k rows alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_top(counts: DataFrame, k: int, order, rank_col: str = "rank") -> DataFrame:
    """The first k rows of ``counts`` by ``order``, numbered from 1."""
    top = counts.orderBy(*order).limit(k)
    # The window sees at most k rows: the limit above already cut them.
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def count_by_first_seen(df: DataFrame, key: str) -> DataFrame:
    """Rows per key value with the lowest row_ord seen for it."""
    return (df.groupBy(key)
            .agg(F.count(F.lit(1)).alias("n"), F.min("row_ord").alias("first_ord")))


def top_threats(kept: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent threat types exactly as stored; null is skipped."""
    counts = count_by_first_seen(kept.filter(F.col("threat_type").isNotNull()), "threat_type")
    top = ranked_top(counts, k, [F.desc("n"), F.asc("first_ord")])
    return top.select("rank", "threat_type", "n")


def top_sources(kept: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent sources of the kept alerts, ranked from 1."""
    counts = count_by_first_seen(kept.filter(F.col("src_ip").isNotNull()), "src_ip")
    top = ranked_top(counts, k, [F.desc("n"), F.asc("first_ord")])
    return top.select("rank", "src_ip", "n")


def top_sources_search(top: DataFrame) -> DataFrame:
    """The leaderboard as one comma-joined list and as a search string."""
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("rank", "src_ip"))),
                          lambda s: s["src_ip"])
    return (top.agg(ordered.alias("ips"))
            .select(F.array_join("ips", ",").alias("ip_list"),
                    F.concat(F.lit("src_ip:("), F.array_join("ips", " OR "), F.lit(")"))
                    .alias("search")))
