"""History across runs: leaderboards, observations and scores of earlier runs.

History tables are append-mostly Parquet tables keyed by ``execution_id``.
Correlated per-address lookups become one aggregate per table joined to
the current sources. The run being scored (its id and as-of time) travels
as a one-row DataFrame, so no value is collected to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bastion.functions import rules
from bastion.functions.scalars import constants
from bastion.functions.text import py_round, seconds_between, strip
from bastion.operators.toplists import ranked_top


def _whole_seconds(c):
    return F.date_trunc("second", F.col(c) if isinstance(c, str) else c).cast("timestamp_ntz")


# ── cutoffs and the current run ──────────────────────────────────

def run_cutoffs(observations: DataFrame, scores: DataFrame, executions: DataFrame) -> DataFrame:
    """Per run: the earliest observation time, else earliest score time, else its run time."""
    obs = (observations.filter(F.col("created_at").isNotNull()).groupBy("execution_id")
           .agg(F.min("created_at").alias("obs_t")))
    sc = (scores.filter(F.col("created_at").isNotNull()).groupBy("execution_id")
          .agg(F.min("created_at").alias("score_t")))
    ex = executions.groupBy("execution_id").agg(F.min("execution_time").alias("exec_t"))
    ids = (observations.select("execution_id").unionByName(scores.select("execution_id"))
           .unionByName(executions.select("execution_id")).distinct())
    return (ids.join(obs, "execution_id", "left").join(sc, "execution_id", "left")
            .join(ex, "execution_id", "left")
            .select("execution_id",
                    _whole_seconds(F.coalesce("obs_t", "score_t", "exec_t")).alias("cutoff")))


def latest_run(observations: DataFrame, scores: DataFrame, executions: DataFrame) -> DataFrame:
    """One row (execution_id, as_of): the latest recorded run and its cutoff."""
    latest = executions.select(F.max_by("execution_id", F.struct("execution_time", "execution_id"))
                               .alias("execution_id"))
    return latest.join(run_cutoffs(observations, scores, executions), "execution_id") \
        .select("execution_id", F.col("cutoff").alias("as_of"))


def new_run(spark, run_id: str, as_of: dt.datetime) -> DataFrame:
    """One row (execution_id, as_of) for a run that is not recorded yet."""
    return spark.createDataFrame([(run_id, as_of)], "execution_id string, as_of timestamp_ntz")


# ── as-of summaries ──────────────────────────────────────────────

def run_context(run) -> dict:
    """The run's id and as-of time as constants (``run`` is one row, or already a context)."""
    if isinstance(run, dict):
        return run
    return constants(run.select(F.col("execution_id").alias("_run"), "as_of"))


def _prior(rows: DataFrame, run) -> DataFrame:
    """Rows of other runs created strictly before the run's as-of time (whole seconds)."""
    ctx = run_context(run)
    return (rows.select("*", *[value.alias(name) for name, value in ctx.items()])
            .filter(F.col("created_at").isNotNull() & (F.col("execution_id") != F.col("_run"))
                    & (_whole_seconds("created_at") < F.col("as_of"))))


def observation_history(observations: DataFrame, run) -> DataFrame:
    """Per source seen before the run: counts, runs, days, first/last seen and recency."""
    prior = _prior(observations, run).filter(strip("source_ip") != "")
    recent = _whole_seconds("created_at") >= F.col("as_of") - F.expr("INTERVAL 7 DAYS")
    agg = prior.groupBy("source_ip").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("execution_id").alias("prior_runs"),
        F.sum("attack_count").alias("total_attacks"),
        F.max("attack_count").alias("max_attacks"),
        F.count_distinct(F.to_date("created_at")).alias("days_seen"),
        F.min("created_at").alias("first_seen"),
        F.max("created_at").alias("last_seen"),
        F.count_distinct(F.when(recent, F.col("execution_id"))).alias("recent_runs"),
        F.first("as_of").alias("as_of"))
    return agg.select("source_ip", "occurrences", "prior_runs", "total_attacks", "max_attacks",
                      "days_seen", "first_seen", "last_seen", "recent_runs",
                      py_round(seconds_between("last_seen", "as_of") / 86400.0, 1)
                      .alias("last_seen_days"))


def score_history(scores: DataFrame, run, seen: DataFrame) -> DataFrame:
    """Per source seen before the run: best score and its tier, times recommended, latest tier."""
    prior = (_prior(scores, run).join(seen.select("source_ip"), "source_ip", "left_semi")
             .withColumn("score", F.coalesce("final_score", "total_score")))
    tier = strip("recommendation")
    recommended = (F.col("is_recommended")
                   | (F.col("is_recommended").isNull() & tier.isin(rules.MONITOR_OR_HIGHER)))
    agg = prior.groupBy("source_ip").agg(
        F.max("score").alias("best_score"),
        F.max_by("recommendation", F.struct("score", "created_at", "execution_id", "score_id"))
        .alias("best_raw"),
        F.count_if(F.coalesce(recommended, F.lit(False))).alias("times_recommended"),
        F.max_by(tier, F.when(tier != "", F.struct("created_at", "execution_id", "score_id")))
        .alias("latest_tier"))
    best_tier = F.when(strip("best_raw") != "", F.col("best_raw"))
    return agg.select("source_ip", "best_score", best_tier.alias("best_tier"),
                      "times_recommended", "latest_tier")


def history_summary(observations: DataFrame, scores: DataFrame, run: DataFrame) -> DataFrame:
    """Observation and score summaries of every source seen before the run, in one row each."""
    ctx = run_context(run)
    obs = observation_history(observations, ctx)
    return obs.join(score_history(scores, ctx, obs), "source_ip", "left")


def history_component(summary: DataFrame) -> DataFrame:
    """The history score (0-15) and its reasons, per summarised source."""
    prior = F.when(F.col("prior_runs") > 0, F.col("prior_runs")).otherwise(F.col("occurrences"))
    recent = F.coalesce("recent_runs", F.lit(0))
    times_rec = F.coalesce("times_recommended", F.lit(0))
    runs_pts = F.when(prior >= 4, 9).when(prior >= 2, 6).when(prior == 1, 3).otherwise(0)
    recent_pts = F.when(recent > 0, 3).otherwise(0)
    fresh = F.coalesce(F.col("last_seen_days") <= 2, F.lit(False))
    fresh_pts = F.when(fresh, 2).otherwise(0)
    tier_reached = F.coalesce(F.col("best_tier").isin(rules.MONITOR_OR_HIGHER), F.lit(False))
    rec_pts = F.when(times_rec > 0, 3).when(tier_reached, 2).otherwise(0)
    reasons = F.array_compact(F.array(
        F.when(prior >= 1, F.format_string("历史出现 %d 次", prior)),
        F.when(recent > 0, F.format_string("近7天重复出现 %d 次", recent)),
        F.when(fresh, F.lit("最近2天内再次出现")),
        F.when(times_rec > 0, F.format_string("过去曾 %d 次进入推荐清单", times_rec))
        .when(tier_reached, F.concat(F.lit("历史曾达到"), F.col("best_tier")))))
    return summary.select(
        "source_ip",
        F.least(runs_pts + recent_pts + fresh_pts + rec_pts, F.lit(rules.HISTORY_CAP))
        .cast("int").alias("history_score"),
        prior.alias("prior_runs"), F.col("occurrences").alias("historical_occurrences"),
        recent.alias("recent_runs"), F.col("first_seen").alias("hist_first_seen"),
        F.col("last_seen").alias("hist_last_seen"), "last_seen_days",
        times_rec.alias("times_recommended"), "best_tier", "best_score", "latest_tier",
        reasons.alias("history_reasons"))


# ── leaderboards ─────────────────────────────────────────────────

def repeat_offenders(top_attackers: DataFrame, min_repeats: int = 3) -> DataFrame:
    """Fallback history from leaderboards alone: appearances, runs, last seen."""
    return (top_attackers.groupBy("source_ip")
            .agg(F.count(F.lit(1)).alias("appearances"),
                 F.count_distinct("execution_id").alias("runs"),
                 F.max("execution_time").alias("last_seen"))
            .withColumn("repeat_attacker", F.col("appearances") > min_repeats))


def recent_runs(top_attackers: DataFrame, k: int = 10) -> DataFrame:
    """The k latest runs of the leaderboard table, one time and file per run."""
    runs = (top_attackers.groupBy("execution_id")
            .agg(F.min("execution_time").alias("run_time"), F.min("source_file").alias("source_file")))
    return ranked_top(runs, k, [F.desc("run_time"), F.desc("execution_id")]) \
        .select("rank", "execution_id", "run_time", "source_file")


def run_leaderboard(top_attackers: DataFrame, run: str | None = None) -> DataFrame:
    """One run's leaderboard rows; by default the run of the latest leaderboard time."""
    if run is None:
        latest = top_attackers.select(F.max_by("execution_id", F.struct("execution_time",
                                                                        "execution_id"))
                                      .alias("execution_id"))
        rows = top_attackers.join(latest, "execution_id", "left_semi")
    else:
        rows = top_attackers.filter(F.col("execution_id") == run)
    return rows.select("entry_id", "source_ip", "ip_count", "rank_in_execution", "real_block")


def all_time_leaderboard(top_attackers: DataFrame, k: int = 100) -> DataFrame:
    """The k sources with the most alerts over all runs (ties to the lowest address)."""
    totals = (top_attackers.groupBy("source_ip")
              .agg(F.sum("ip_count").alias("total"), F.count(F.lit(1)).alias("rows"),
                   F.coalesce(F.bool_or("real_block"), F.lit(False)).alias("ever_blocked")))
    return ranked_top(totals, k, [F.desc("total"), F.asc("source_ip")]) \
        .select("rank", "source_ip", "total", "rows", "ever_blocked")


def score_timeline(scores: DataFrame, sources: DataFrame) -> DataFrame:
    """Every score row of the given sources, numbered per source oldest first."""
    # ``sources`` is a top-k list: its size is bounded by k.
    rows = scores.join(F.broadcast(sources.select("source_ip")), "source_ip", "left_semi")
    w = Window.partitionBy("source_ip").orderBy(F.asc_nulls_first("created_at"), "score_id")
    return rows.select("score_id", "source_ip", "execution_id", "created_at",
                       F.coalesce("final_score", "total_score").alias("final_score"),
                       "recommendation", F.row_number().over(w).cast("bigint").alias("seq"))


# ── maintenance ──────────────────────────────────────────────────

def reconcile_blocked(top_attackers: DataFrame, blocked: DataFrame) -> DataFrame:
    """Set real_block on rows of addresses blocked on the firewall, never clearing a flag."""
    listed = blocked.select(F.col("ip").alias("source_ip"), F.lit(True).alias("matched")).distinct()
    joined = top_attackers.join(listed, "source_ip", "left")
    matched = F.coalesce("matched", F.lit(False))
    return joined.select(*[F.when(matched, F.lit(True)).otherwise(F.col("real_block")).alias(c)
                           if c == "real_block" else F.col(c) for c in top_attackers.columns],
                         matched.alias("matched"))


def apply_retention(table: DataFrame, time_col: str, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Rows whose time is at or after ``as_of - days``; strictly older rows go."""
    cutoff = as_of - dt.timedelta(days=days)
    return table.filter(F.col(time_col) >= F.lit(cutoff).cast("timestamp_ntz"))


def conform(df: DataFrame, schema: StructType, defaults: dict | None = None) -> DataFrame:
    """Read a table written under an older schema as ``schema``.

    Missing columns get their default (or null); existing ones are cast.
    """
    defaults = defaults or {}
    have = set(df.columns)
    cols = []
    for field in schema.fields:
        if field.name in have:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            value = defaults.get(field.name)
            cols.append(F.lit(value).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def replace_run(history: DataFrame, new_rows: DataFrame, run_id: str) -> DataFrame:
    """The history table with one run's rows replaced by ``new_rows``; without new rows nothing changes."""
    replaced = new_rows.filter(F.col("execution_id") == F.lit(run_id)).select("execution_id").distinct()
    kept = history.join(replaced, "execution_id", "left_anti").select(*history.columns)
    return kept.unionByName(new_rows.select(*history.columns))
