"""The daily run and the history it records.

A run scores the kept alerts of its window with the history of earlier
runs, builds the blocklist, and records three history tables: the
leaderboard, an observation per scored source and a score per scored
source. Recording replaces the run's own rows, so re-running a day gives
the same tables. New snapshots are written to fresh folders; inputs are
never overwritten.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bastion.functions import rules
from bastion.functions.ordering import global_index
from bastion.functions.scalars import constant
from bastion.operators import exclusions, history, scoring, toplists

VC = "array<struct<value:string,n:bigint>>"


def _next_id(table: DataFrame, id_col: str):
    """The first unused id of a history table (largest id plus one), as a constant."""
    return constant(table.agg((F.coalesce(F.max(id_col), F.lit(0)) + 1).alias("_base")))


def value_counts(rows: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Per source: (value, count) pairs in descending count order, ties first seen."""
    counts = (rows.groupBy("src_ip", F.col(value_col).alias("value"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("row_ord").alias("first_ord")))
    # One entry per distinct value of a source: bounded by the value vocabulary.
    return counts.groupBy("src_ip").agg(
        F.transform(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("k"), "first_ord",
                                                         "value", "n"))),
                    lambda s: F.struct(s["value"].alias("value"), s["n"].alias("n")))
        .cast(VC).alias(out_col))


def top_source_rows(kept: DataFrame, blocked: DataFrame, run_id: str, run_time: dt.datetime,
                    source_file: str, leaderboard: DataFrame, k: int = 10) -> DataFrame:
    """The run's leaderboard rows: top sources, their main threat and blocked flag."""
    top = toplists.top_sources(kept, k)
    main = scoring.top_threats_per_source(kept.join(top.select("src_ip"), "src_ip", "left_semi"), 1)
    listed = blocked.select(F.col("ip").alias("src_ip"), F.lit(True).alias("_blocked")).distinct()
    return (top.join(main, "src_ip", "left").join(listed, "src_ip", "left")
            .select((_next_id(leaderboard, "entry_id") + F.col("rank") - 1).cast("bigint").alias("entry_id"),
                    F.lit(run_id).alias("execution_id"),
                    F.lit(run_time).cast("timestamp_ntz").alias("execution_time"),
                    F.col("src_ip").alias("source_ip"), F.col("n").alias("ip_count"),
                    F.get(F.col("top_threats"), 0).alias("threat_type"),
                    F.lit(source_file).alias("source_file"),
                    F.col("rank").alias("rank_in_execution"),
                    F.coalesce("_blocked", F.lit(False)).alias("real_block")))


def observation_rows(scored: DataFrame, kept: DataFrame, run_id: str, run_time: dt.datetime,
                     observations: DataFrame) -> DataFrame:
    """One observation per scored source: count, threat and severity distributions."""
    rows = exclusions.narrow_to_sources(kept, scored)
    threats = value_counts(rows.filter(F.col("threat_type").isNotNull()), "threat_type", "threat_types")
    sev = value_counts(rows, "severity", "severity_dist")
    obs = (scored.select("src_ip", "attack_count").join(threats, "src_ip", "left")
           .join(sev, "src_ip", "left"))
    indexed = global_index(obs, [F.col("src_ip")], "_i")
    return indexed.select((_next_id(observations, "obs_id") + F.col("_i") - 1).cast("bigint").alias("obs_id"),
                          F.lit(run_id).alias("execution_id"), F.col("src_ip").alias("source_ip"),
                          "attack_count",
                          F.coalesce("threat_types", F.array().cast(VC)).alias("threat_types"),
                          "severity_dist", F.lit(run_time).cast("timestamp_ntz").alias("created_at"))


def score_rows(scored: DataFrame, recommended: DataFrame, run_id: str, run_time: dt.datetime,
               scores: DataFrame) -> DataFrame:
    """One score row per scored source, with its tier, recommendation flag and snapshot."""
    flag = recommended.select("src_ip", F.lit(True).alias("_rec"))
    details = F.struct(
        F.struct("volume", "diversity", "severity", "persistence", "chain", "payload").alias("scores"),
        F.col("stages"), F.col("payload_reasons"), F.col("history_reasons"), F.col("reasons"))
    joined = global_index(scored.join(flag, "src_ip", "left"), [F.col("src_ip")], "_i")
    return joined.select((_next_id(scores, "score_id") + F.col("_i") - 1).cast("bigint").alias("score_id"),
                         F.lit(run_id).alias("execution_id"), F.col("src_ip").alias("source_ip"),
                         F.col("final_score").alias("total_score"), "base_score",
                         F.col("history_score").cast("double").alias("history_score"),
                         "final_score", "attack_count",
                         F.coalesce("historical_occurrences", F.lit(0)).cast("bigint")
                         .alias("historical_occurrences"),
                         "recommendation", F.coalesce("_rec", F.lit(False)).alias("is_recommended"),
                         F.lit(run_time).cast("timestamp_ntz").alias("created_at"),
                         details.alias("details"))


def score_run(kept: DataFrame, observations: DataFrame, scores: DataFrame, run: DataFrame) -> DataFrame:
    """Scored sources of a run, with history as of the run's cutoff."""
    hist = history.history_component(history.history_summary(observations, scores, run))
    return scoring.score_sources(kept, hist, read_packets=True)


def record_run(top_attackers: DataFrame, observations: DataFrame, scores: DataFrame,
               new_top: DataFrame, new_obs: DataFrame, new_scores: DataFrame, run_id: str,
               blocked: DataFrame | None = None) -> dict:
    """The three history tables with the run's rows replaced (and block flags reconciled)."""
    top = history.replace_run(top_attackers, new_top, run_id)
    if blocked is not None:
        top = history.reconcile_blocked(top, blocked).drop("matched")
    obs = history.replace_run(observations, new_obs, run_id)
    score_cols = scores.columns + [c for c in new_scores.columns if c not in scores.columns]
    new_scores = new_scores.select(*score_cols)
    sc = history.replace_run(history.conform(scores, new_scores.schema), new_scores, run_id)
    return {"top_attackers": top, "ip_observations": obs, "ip_scores": sc}


def write_history(tables: dict, out_dir: str) -> dict:
    """Write each history table partitioned by run, and read the snapshots back."""
    out = {}
    for name, df in tables.items():
        path = f"{out_dir}/{name}"
        df.write.mode("overwrite").partitionBy("execution_id").parquet(path)
        out[name] = df.sparkSession.read.parquet(path).select(*df.columns)
    return out


def write_run_rows(rows: DataFrame, table_path: str) -> None:
    """Replace one run's rows in a history table stored partitioned by execution_id.

    Only the partitions of the runs present in ``rows`` are rewritten
    (dynamic partition overwrite): recording a run costs that run's rows,
    not the whole history, earlier runs are never touched, and recording
    the same run again leaves the table as recording it once.
    """
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("execution_id").parquet(table_path))


def record_rows(table: DataFrame, rows: DataFrame, run_id: str, path: str) -> DataFrame:
    """Write one run's rows below ``path``, and give the history table with them in place of the run's earlier ones.

    Columns that only one side has are null in the other's rows. A run
    without rows changes nothing.
    """
    write_run_rows(rows, path)
    new = table.sparkSession.read.schema(rows.schema).parquet(path)
    schema = StructType([*table.schema.fields, *[f for f in new.schema.fields if f.name not in table.columns]])
    return history.replace_run(history.conform(table, schema), history.conform(new, schema), run_id)


def recommendation_export(scored_recommended: DataFrame, cards: DataFrame,
                          persistence: DataFrame) -> DataFrame:
    """Flatten each recommended source's card into the 22-column recommendations file."""
    sev_values = F.transform("severity_levels", lambda s: s["value"])
    max_sev = F.get(F.filter(sev_values, lambda v: v.isin(rules.EXPORT_SEVERITY_LEVELS)), 0)
    df = (scored_recommended.join(cards.select("src_ip", "threat_types", "severity_levels",
                                               "sample_descriptions", "top_urls"), "src_ip", "left")
          .join(persistence.select("src_ip", "first_label", "last_label"), "src_ip", "left"))
    join = lambda arr, n, sep="|": F.array_join(F.slice(F.coalesce(arr, F.array()), 1, n), sep)
    as_text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    return df.select(
        F.col("src_ip").alias("ip"), F.col("final_score").cast("string").alias("score_zh"),
        F.col("recommendation").alias("advice_zh"), as_text("attack_count").alias("attack_count_zh"),
        as_text("k").alias("threat_count_zh"),
        join(F.transform("threat_types", lambda s: s["value"]), 5).alias("main_threats_zh"),
        F.coalesce(max_sev, F.lit("")).alias("max_severity_zh"),
        F.array_join("stages", " → ").alias("attack_chain_zh"),
        F.array_join("payload_reasons", "|").alias("payload_risk_zh"),
        F.coalesce("first_label", F.lit("")).alias("first_seen_zh"),
        F.coalesce("last_label", F.lit("")).alias("last_seen_zh"),
        as_text("historical_occurrences").alias("history_count_zh"),
        join(F.col("sample_descriptions"), 2).alias("sample_desc_zh"),
        join(F.transform("top_urls", lambda s: s["value"]), 3).alias("sample_url_zh"),
        as_text("base_score").alias("base_score"), as_text("history_score").alias("history_score"),
        as_text("final_score").alias("final_score"),
        as_text("historical_occurrences").alias("historical_occurrences"),
        as_text("times_recommended").alias("previous_recommendation_count"),
        as_text("hist_first_seen").alias("first_seen"), as_text("hist_last_seen").alias("last_seen"),
        F.array_join("reasons", "|").alias("recommendation_reasons"))
