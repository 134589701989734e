"""Pseudonymised tables for an outside reviewer, and folding verdicts back.

Addresses are replaced by salted SHA-256 actor ids; the map back to
addresses is its own table and never leaves the organisation. Shared
tables carry no raw address, URL or payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bastion.functions import rules
from bastion.functions.scalars import combine_rows
from bastion.functions.text import first_match, py_round, seconds_between, strip

LEVELS = [name for name, _ in rules.THREAT_LEVELS]


def actor_id(ip_col, salt: str):
    """First 12 hex characters of SHA-256 of the address followed by the salt."""
    if not salt:
        raise ValueError("a salt is required for pseudonymous actor ids")
    ip = F.col(ip_col) if isinstance(ip_col, str) else ip_col
    return F.substring(F.sha2(F.concat(ip, F.lit(salt)), 256), 1, 12)


def threat_level(threat_col="threat_type"):
    """Severity level inferred from a threat name (default medium)."""
    return first_match(F.lower(F.col(threat_col)), rules.THREAT_LEVELS, rules.THREAT_LEVEL_DEFAULT)


def threat_severity(alerts: DataFrame) -> DataFrame:
    """Threat names of all alerts counted by inferred level; all four levels always appear."""
    counts = (alerts.filter(F.col("threat_type").isNotNull())
              .groupBy(threat_level().alias("level")).agg(F.count(F.lit(1)).alias("n")))
    levels = alerts.sparkSession.createDataFrame([(lv, i) for i, lv in enumerate(LEVELS)],
                                                 "level string, pos int")
    return (levels.join(counts, "level", "left")
            .select("level", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "pos"))


def pseudonym_map(alerts: DataFrame, salt: str) -> DataFrame:
    """One row per distinct source address with its actor id."""
    return (alerts.select("src_ip").filter(F.col("src_ip").isNotNull()).distinct()
            .select(actor_id("src_ip", salt).alias("actor_id"), "src_ip"))


def actor_profiles(alerts: DataFrame, top: DataFrame, salt: str) -> DataFrame:
    """Per top source: count, threats, main threat, level breakdown and alert rate."""
    rows = alerts.join(top.select("src_ip", "rank", F.col("n").alias("attack_count")), "src_ip")
    per_threat = (rows.filter(F.col("threat_type").isNotNull())
                  .groupBy("src_ip", "threat_type")
                  .agg(F.count(F.lit(1)).alias("n"), F.min("row_ord").alias("first_ord"))
                  .withColumn("level", threat_level()))
    dist = per_threat.groupBy("src_ip").agg(
        F.transform(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("k"), "first_ord",
                                                         "threat_type", "n"))),
                    lambda s: F.struct(s["threat_type"].alias("value"), s["n"].alias("n")))
        .alias("threat_distribution"),
        F.count(F.lit(1)).alias("unique_threat_types"),
        F.struct(*[F.sum(F.when(F.col("level") == lv, F.col("n")).otherwise(0)).alias(lv)
                   for lv in LEVELS]).alias("severity_breakdown"))
    times = rows.groupBy("src_ip", "rank", "attack_count").agg(
        F.count("time").alias("n_times"), F.min("time").alias("t0"), F.max("time").alias("t1"))
    hours = seconds_between("t0", "t1") / 3600.0
    rate = F.when(F.col("n_times") >= 2,
                  py_round(F.col("attack_count") / F.greatest(hours, F.lit(0.1)), 1))
    zero = F.struct(*[F.lit(0).cast("bigint").alias(lv) for lv in LEVELS])
    return (times.join(dist, "src_ip", "left")
            .select("rank", actor_id("src_ip", salt).alias("actor_id"), "attack_count",
                    F.coalesce("unique_threat_types", F.lit(0)).alias("unique_threat_types"),
                    F.coalesce(F.get(F.col("threat_distribution"), 0)["value"], F.lit(rules.UNKNOWN))
                    .alias("primary_threat"),
                    F.coalesce("threat_distribution",
                               F.array().cast("array<struct<value:string,n:bigint>>"))
                    .alias("threat_distribution"),
                    F.coalesce("severity_breakdown", zero).alias("severity_breakdown"),
                    rate.alias("attacks_per_hour")))


def sanitized_overview(alerts: DataFrame, top_threats: DataFrame, profiles: DataFrame) -> DataFrame:
    """One row for the reviewer: totals, levels, top threats, hourly counts, actor profiles.

    One pass over the alerts counts them by source, by threat, by hour and in all.
    """
    parts = alerts.select("src_ip", "threat_type", F.hour("time").alias("hour")).groupingSets(
        [["src_ip"], ["threat_type"], ["hour"], []], "src_ip", "threat_type", "hour").agg(
        F.grouping_id().alias("part"), F.count(F.lit(1)).alias("n"))
    # grouping_id sets a bit for each column that a grouping leaves out, the first column's highest.
    by_source, by_threat, by_hour, all_rows = (F.col("part") == i for i in (0b011, 0b101, 0b110, 0b111))
    known_threat = by_threat & F.col("threat_type").isNotNull()

    def total(condition) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    counts = parts.agg(
        total(all_rows).alias("total_records"), F.count_if(by_source & F.col("src_ip").isNotNull()).alias("total_unique_ips"),
        F.count_if(known_threat).alias("total_threat_types"),
        F.struct(*[total(known_threat & (threat_level() == lv)).alias(lv) for lv in LEVELS]).alias("severity_distribution"),
        F.array_sort(F.collect_list(F.when(by_hour & F.col("hour").isNotNull(), F.struct("hour", "n")))).alias("time_distribution"))
    threats = top_threats.withColumn("level", threat_level()).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "threat_type", "n", "level"))),
                    lambda s: F.struct(s["threat_type"].alias("type"), s["n"].alias("count"),
                                       s["level"].alias("severity"))).alias("top_threats"))
    actors = profiles.agg(F.array_sort(F.collect_list(F.struct(*profiles.columns)))
                          .alias("top_actors"))
    columns = ["total_records", "total_unique_ips", "total_threat_types", "severity_distribution", "top_threats", "time_distribution",
               "top_actors"]
    return combine_rows([counts, threats, actors]).select(columns)


def historical_actors(leaderboard: DataFrame, salt: str, k: int = 20) -> DataFrame:
    """The first k ranks of an all-time leaderboard, pseudonymised."""
    return (leaderboard.filter(F.col("rank") <= k)
            .select("rank", actor_id("source_ip", salt).alias("actor_id"), "total",
                    F.col("rows").alias("runs")))


def resolve_verdicts(verdicts: DataFrame, pseudonyms: DataFrame) -> DataFrame:
    """Outside verdicts mapped back to addresses, with defaults for missing fields."""
    ids = pseudonyms.groupBy("actor_id").agg(F.min("src_ip").alias("src_ip"))
    v = verdicts.filter(F.col("actor_id").isNotNull())
    joined = v.join(ids, "actor_id", "left")
    ip = F.coalesce(F.col("src_ip"), F.concat(F.lit("unknown("), F.col("actor_id"), F.lit(")")))
    return joined.select("verdict_no", ip.alias("ip"),
                         F.coalesce("reason", F.lit("")).alias("reason"),
                         F.coalesce("risk", F.lit("medium")).alias("risk"),
                         F.coalesce("confidence", F.lit(0.0)).alias("confidence"))


def verdict_feedback(verdicts: DataFrame, pseudonyms: DataFrame, entries: DataFrame) -> DataFrame:
    """Per review batch: how many verdicts changed a blacklist entry, and how many named nobody known.

    Verdicts apply in their order across batches: the first on an address
    without an entry inserts one, later ones overwrite it only if the risk is 'high'.
    """
    ids = pseudonyms.groupBy("actor_id").agg(F.min("src_ip").alias("ip"))
    listed = entries.select("ip", F.lit(True).alias("listed")).distinct()
    known = verdicts.join(ids, "actor_id", "left").join(listed, "ip", "left")
    nth = F.row_number().over(Window.partitionBy("ip").orderBy("verdict_no"))
    outcome = (F.when(F.col("actor_id").isNull() | (strip("ip") == ""), "no_actor")
               .when(F.col("ip").isNull(), "unknown")
               .when(F.col("listed").isNull() & (F.col("nth") == 1), "inserted")
               .when(F.col("risk") == "high", "overwritten").otherwise("unchanged"))
    # Only verdicts on known addresses need an order; the others would all share one null key.
    named = known.filter(F.col("ip").isNotNull()).withColumn("nth", nth)
    judged = named.unionByName(known.filter(F.col("ip").isNull()).withColumn("nth", F.lit(0))).withColumn("outcome", outcome)
    counts = [F.count_if(F.col("outcome") == name).alias(name)
              for name in ("inserted", "overwritten", "unchanged", "unknown", "no_actor")]
    return (judged.groupBy("review_batch").agg(F.count(F.lit(1)).alias("verdicts"), *counts)
            .select("review_batch", "verdicts", (F.col("inserted") + F.col("overwritten")).alias("changed"), "inserted",
                    "overwritten", "unchanged", "unknown", "no_actor"))


def verdict_reason():
    pct = py_round(F.col("confidence") * 100.0, 0).cast("bigint")
    return F.format_string("AI研判: %s (风险: %s, 置信度: %d%%)",
                           F.col("reason"), F.col("risk"), pct)


def merge_verdicts(entries: DataFrame, resolved: DataFrame) -> DataFrame:
    """Upsert verdicts into the blacklist entries: new addresses are added; only 'high' overwrites."""
    usable = resolved.filter((strip("ip") != "") & ~F.col("ip").startswith("unknown("))
    per_ip = usable.withColumn("text", verdict_reason()).groupBy("ip").agg(
        F.max_by("text", F.when(F.col("risk") == "high", F.col("verdict_no"))).alias("last_high"),
        F.min_by("text", "verdict_no").alias("first_text"))
    base = entries.select("ip", F.col("reason").alias("existing"))
    joined = base.join(per_ip, "ip", "full")
    reason = F.coalesce("last_high", "existing", "first_text")
    origin = F.when(F.col("last_high").isNull() & F.col("existing").isNotNull(),
                    F.lit("blacklist")).otherwise(F.lit("verdict"))
    return joined.select("ip", reason.alias("reason"), origin.alias("origin"))
