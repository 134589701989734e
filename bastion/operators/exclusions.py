"""Exclusions: addresses set aside from ranking and scoring.

The exclusion list is the union of the allowlist and the blacklist. It is
small next to the alerts, but its size is not bounded by anything we
control. So the list is counted first: up to ``BROADCAST_MAX_ENTRIES``
addresses (a few tens of MB) it is broadcast and the alerts are filtered
where they are read; beyond that the alerts are shuffled by source for a
sort-merge join, whose skewed partitions (a source holding a third of the
alerts) adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bastion.functions import rules


def exclusion_list(allowlist: DataFrame, blacklist: DataFrame) -> DataFrame:
    """One row per listed address; the blacklist entry wins over the allowlist one."""
    both = (blacklist.select("ip", F.lit("blacklist").alias("listed_by"),
                             F.lit(rules.BLACKLIST_REASON).alias("reason"), F.lit(0).alias("prio"))
            .unionByName(allowlist.select("ip", F.lit("allowlist").alias("listed_by"),
                                          "reason", F.lit(1).alias("prio"))))
    return (both.groupBy("ip")
            .agg(F.min_by(F.struct("listed_by", "reason"), "prio").alias("e"))
            .select("ip", "e.listed_by", "e.reason"))


# Largest exclusion list broadcast to every task (addresses are short text).
BROADCAST_MAX_ENTRIES = 2_000_000


def _bounded_broadcast(listed: DataFrame) -> DataFrame:
    """The list with a broadcast hint when its counted size is within the bound."""
    return F.broadcast(listed) if listed.count() <= BROADCAST_MAX_ENTRIES else listed


def exclude_sources(alerts: DataFrame, exclusions: DataFrame) -> DataFrame:
    """The kept alerts: every alert whose source is not listed (exact text match).

    Alerts without a source stay for report totals; per-source results drop them.
    """
    listed = _bounded_broadcast(exclusions.select(F.col("ip").alias("src_ip")).distinct())
    return alerts.join(listed, on="src_ip", how="left_anti")


def narrow_to_sources(alerts: DataFrame, sources: DataFrame) -> DataFrame:
    """The alerts from which to compute results of the given sources (each listed once).

    Up to the same bound the list goes to the alerts, and those of other sources are left
    out where they are read. A longer list leaves them in: to find them, alerts would be shuffled
    by source, and all alerts of the busiest one would reach a single task. So join what
    is computed per source to the list.
    """
    listed = sources.select("src_ip")
    if listed.count() > BROADCAST_MAX_ENTRIES:
        return alerts.filter(F.col("src_ip").isNotNull())
    return alerts.join(F.broadcast(listed), "src_ip", "left_semi")


def exclusion_audit(alerts: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Per exclusion entry: alerts it removed, and the first threat type it hid."""
    hits = (alerts.select("src_ip", "row_ord", "threat_type")
            .join(_bounded_broadcast(exclusions.select(F.col("ip").alias("src_ip"))), "src_ip",
                  "left_semi")
            .groupBy("src_ip")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.min_by("threat_type",
                          F.when(F.col("threat_type").isNotNull(), F.col("row_ord")))
                 .alias("first_threat"),
                 F.count("threat_type").alias("n_typed")))
    joined = exclusions.join(hits, exclusions["ip"] == hits["src_ip"], "left")
    example = (F.when(F.col("n").isNull(), F.lit(None))
               .when(F.col("n_typed") > 0, F.col("first_threat"))
               .otherwise(F.lit(rules.NO_THREAT_TYPE)))
    return joined.select("ip", "listed_by", "reason",
                         F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                         example.alias("example_threat"))
