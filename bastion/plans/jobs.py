"""Jobs over a folder of stored tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``<tables_dir>/<name>.parquet`` and returns a DataFrame. Building it may run
small jobs, whose results enter the plan, and write files; jobs that write take
their output folder from the session (see ``bastion.session.work_dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql.types import (ArrayType, BooleanType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampNTZType)

from bastion.functions import rules
from bastion.functions.ordering import global_index
from bastion.functions.scalars import constant, with_constants
from bastion.operators import (evidence, exclusions, history, incidents, model, privacy, profile, redaction,
                               returning, scoring, selection, toplists, trends)
from bastion.plans import daily_run
from bastion.session import computed_once, work_dir
from bastion.sources import address_lists, exports
from bastion.sources import alerts as alert_sources
from bastion.sources.tables import Tables, table_path
from bastion.streaming import daily

# The run these jobs score when a run must be named: the morning after the
# last alert day, as the daily schedule would run it.
DEFAULT_RUN_ID = "20260329083000-bastion"
DEFAULT_RUN_TIME = dt.datetime(2026, 3, 29, 8, 30, 0)
DEFAULT_RUN_SOURCE = "bastion/daily-run"

_VC = ArrayType(StructType([StructField("value", StringType()), StructField("n", LongType())]))
# The current schemas of the three history tables (older snapshots may lack columns).
CURRENT_HISTORY_SCHEMAS = {
    "top_attackers": StructType([
        StructField("entry_id", LongType()), StructField("execution_id", StringType()),
        StructField("execution_time", TimestampNTZType()), StructField("source_ip", StringType()),
        StructField("ip_count", LongType()), StructField("threat_type", StringType()),
        StructField("source_file", StringType()), StructField("rank_in_execution", IntegerType()),
        StructField("real_block", BooleanType())]),
    "ip_observations": StructType([
        StructField("obs_id", LongType()), StructField("execution_id", StringType()),
        StructField("source_ip", StringType()), StructField("attack_count", LongType()),
        StructField("threat_types", _VC), StructField("severity_dist", _VC),
        StructField("created_at", TimestampNTZType())]),
    "ip_scores": StructType([
        StructField("score_id", LongType()), StructField("execution_id", StringType()),
        StructField("source_ip", StringType()), StructField("total_score", DoubleType()),
        StructField("base_score", DoubleType()), StructField("history_score", DoubleType()),
        StructField("final_score", DoubleType()), StructField("attack_count", LongType()),
        StructField("historical_occurrences", LongType()), StructField("recommendation", StringType()),
        StructField("is_recommended", BooleanType()), StructField("created_at", TimestampNTZType())]),
}

# What rows recorded before a column existed get in it.
HISTORY_DEFAULTS = {"real_block": False, "base_score": 0.0, "history_score": 0.0, "final_score": 0.0,
                    "historical_occurrences": 0, "is_recommended": False}


# ── shared steps ─────────────────────────────────────────────────

def exclusion_entries(t: Tables) -> DataFrame:
    """Allowlist and blacklist merged into one exclusion list."""
    return exclusions.exclusion_list(address_lists.allowlist_scan(t.allowlist_lines),
                                     address_lists.blacklist_scan(t.blacklist_export))


def kept_alerts(t: Tables) -> DataFrame:
    """Alerts whose source is on neither the allowlist nor the blacklist."""
    return exclusions.exclude_sources(t.alert_log, exclusion_entries(t))


def latest_history(t: Tables) -> DataFrame:
    """History component of every source seen before the latest recorded run."""
    run = history.latest_run(t.ip_observations, t.ip_scores, t.executions)
    return history.history_component(history.history_summary(t.ip_observations, t.ip_scores, run))


def scored_sources(t: Tables) -> DataFrame:
    """Kept sources scored with packet evidence and history as of the latest run."""
    return scoring.score_sources(kept_alerts(t), latest_history(t), read_packets=True)


def _kept_as(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once and read back, for results that are used more than once."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _report(df: DataFrame, path: str) -> None:
    """Write a small table beside a job's result, as one JSON file."""
    df.coalesce(1).write.json(path)


# ── address lists and exclusions ─────────────────────────────────

def blacklist_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct valid IPv4 addresses of the firewall blacklist export, none if it is missing.

    The number of lines that gave no address is written beside them.
    """
    lines = address_lists.read_blacklist_lines(spark, table_path(tables_dir, "blacklist_export"))
    _report(address_lists.blacklist_rejects(lines), f"{work_dir(spark, 'blacklist')}/rejected")
    return address_lists.blacklist_scan(lines)


def blocked_export_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Addresses really blocked on the firewall, from the export's quoted lines."""
    return address_lists.blocked_export_scan(Tables(spark, tables_dir).blacklist_export)


def allowlist_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One entry per allowlisted address, from 'ip,reason' lines or bare addresses."""
    return address_lists.allowlist_scan(Tables(spark, tables_dir).allowlist_lines)


def exclusion_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The addresses set aside from ranking, the blacklist reason winning."""
    return exclusion_entries(Tables(spark, tables_dir))


def exclude_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The kept alerts (row and source)."""
    return kept_alerts(Tables(spark, tables_dir)).select("row_ord", "src_ip")


def exclusion_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per exclusion entry: alerts removed and the first threat it hid."""
    t = Tables(spark, tables_dir)
    return exclusions.exclusion_audit(t.alert_log, exclusion_entries(t))


# ── top lists ────────────────────────────────────────────────────

def top_threats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent threat types among kept alerts."""
    return toplists.top_threats(kept_alerts(Tables(spark, tables_dir)))


def top_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most frequent sources among kept alerts: the run's leaderboard.

    The addresses are also written as one list and as a search string.
    """
    out = work_dir(spark, "top-sources")
    top = _kept_as(toplists.top_sources(kept_alerts(Tables(spark, tables_dir))), f"{out}/ranked")
    _report(toplists.top_sources_search(top), f"{out}/search")
    return top.orderBy("rank")


# ── report profiles ──────────────────────────────────────────────

def outcome_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack outcomes (success, blocked, attempt, ...) with counts and shares."""
    return profile.outcome_distribution(Tables(spark, tables_dir).alert_log)


def successful_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources with a successful attack, numbered in first-seen order."""
    return profile.successful_sources(Tables(spark, tables_dir).alert_log)


def target_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most requested URL paths and the number of distinct paths."""
    return profile.target_paths(Tables(spark, tables_dir).alert_log)


def endpoint_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fifteen most frequent path templates (ids, hashes, UUIDs generalised)."""
    return profile.endpoint_patterns(Tables(spark, tables_dir).alert_log)


def target_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most attacked hosts."""
    return profile.target_hosts(Tables(spark, tables_dir).alert_log)


def hourly_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per hour of day with the peak hour marked."""
    return profile.hourly_histogram(Tables(spark, tables_dir).alert_log)


def report_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert rows of all stored workbooks; also writes them, conformed, as a new alert table, and the failed files."""
    t = Tables(spark, tables_dir)
    out = work_dir(spark, "landed")
    exports.scan_exports(t.export_workbooks).write.parquet(f"{out}/rows")
    rows = spark.read.schema(exports.ROWS).parquet(f"{out}/rows")
    exports.conform_exports(rows, t.header_aliases).write.parquet(f"{out}/alerts")
    failed = exports.failed_exports(t.export_workbooks, spark.read.parquet(f"{out}/alerts"))
    failed.write.json(f"{out}/failed")
    return rows


def conform_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored workbooks' alerts with typed columns; workbooks that gave none are written as failed beside them."""
    t = Tables(spark, tables_dir)
    out = work_dir(spark, "conformed")
    alerts = _kept_as(exports.conform_exports(exports.scan_exports(t.export_workbooks), t.header_aliases), f"{out}/alerts")
    _report(exports.failed_exports(t.export_workbooks, alerts), f"{out}/failed")
    return alerts


def source_day_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts per source and day, and the change against the source's last active day."""
    return trends.source_day_trend(Tables(spark, tables_dir).alert_log)


def run_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days with alerts, and whether a daily run has analysed them."""
    t = Tables(spark, tables_dir)
    return trends.run_coverage(t.alert_log, t.executions)


def recommendation_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recommendation tier, how often scored sources attacked again within a week."""
    t = Tables(spark, tables_dir)
    return trends.recommendation_backtest(t.ip_scores, t.ip_observations, t.executions)


def drop_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alert once, however many exports delivered it."""
    return trends.drop_redelivered(Tables(spark, tables_dir).alert_log)


def sensor_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours in which a sensor was silent although it usually delivers, to find broken exports."""
    return trends.sensor_gap(Tables(spark, tables_dir).sensor_alerts)


def alert_volume_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected alerts per hour of the next day, from the same weekdays before."""
    return trends.alert_volume_forecast(Tables(spark, tables_dir).alert_log)


def blocklist_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources that entered or left the recommended blocklist between run days."""
    t = Tables(spark, tables_dir)
    return trends.blocklist_changes(t.ip_scores, t.executions)


def intrusions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sources that succeeded against a server, what came before and after, and whether they are blocked."""
    t = Tables(spark, tables_dir)
    return incidents.intrusions(t.alert_log, address_lists.allowlist_scan(t.allowlist_lines), address_lists.blacklist_scan(t.blacklist_export))


def attack_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's kept alerts joined into episodes without a pause of over half an hour."""
    return incidents.attack_episodes(kept_alerts(Tables(spark, tables_dir)))


def block_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts of every blacklisted address before and after it was blocked."""
    t = Tables(spark, tables_dir)
    return trends.block_effect(address_lists.blacklist_scan(t.blacklist_export), t.blacklist_export, t.alert_log)


def activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last alert, span, rate and a duration band."""
    return profile.activity_span(Tables(spark, tables_dir).alert_log)


def interarrival_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps between consecutive alerts, bursts and an automation verdict."""
    return profile.interarrival_profile(Tables(spark, tables_dir).alert_log)


def source_port_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source-port diversity, top ports and their concentration."""
    return profile.source_port_profile(Tables(spark, tables_dir).alert_log)


def status_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Response status codes with not-found and forbidden shares."""
    return profile.status_profile(Tables(spark, tables_dir).alert_log)


def scanner_traits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scanner traits read off the port and status profiles."""
    return profile.scanner_traits(Tables(spark, tables_dir).alert_log)


def payload_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SQL, XSS, traversal and web-shell keyword hits, top ten per family."""
    return profile.payload_keywords(Tables(spark, tables_dir).alert_log)


def tool_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One attack-tool indicator per keyword family that was hit."""
    return profile.tool_indicators(profile.payload_keywords(Tables(spark, tables_dir).alert_log))


def attack_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attack stages, span and targets of the ten heaviest sources."""
    return profile.attack_chains(Tables(spark, tables_dir).alert_log)


def defense_posture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allowlist-hit rate, block rate and high-severity share; alerts per severity are written beside them."""
    alerts = Tables(spark, tables_dir).alert_log
    _report(profile.severity_distribution(alerts), f"{work_dir(spark, 'defense-posture')}/severities")
    return profile.defense_posture(alerts)


# ── evidence ─────────────────────────────────────────────────────

def http_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HTTP requests parsed from the kept alerts' captured packets."""
    return evidence.http_requests(kept_alerts(Tables(spark, tables_dir)))


def encoded_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readable snippets of Base64 packets that are not HTTP requests."""
    return evidence.encoded_payloads(kept_alerts(Tables(spark, tables_dir)))


def packet_evidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: packet counts and the first requests, URLs, agents, hosts and snippets."""
    return evidence.packet_evidence(kept_alerts(Tables(spark, tables_dir)))


def evidence_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: the evidence card behind a recommendation."""
    return evidence.evidence_cards(kept_alerts(Tables(spark, tables_dir)))


# ── scoring ──────────────────────────────────────────────────────

def score_normalizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The largest per-source alert count and threat diversity (score scales)."""
    return scoring.score_normalizers(kept_alerts(Tables(spark, tables_dir)))


def volume_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: the volume component of the risk score."""
    kept = kept_alerts(Tables(spark, tables_dir))
    return scoring.volume_score(scoring.source_inputs(kept), scoring.score_normalizers(kept))


def diversity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: the threat-diversity component and its top threats."""
    kept = kept_alerts(Tables(spark, tables_dir))
    inputs = with_constants(scoring.source_inputs(kept), scoring.score_normalizers(kept))
    return (inputs.join(scoring.top_threats_per_source(kept), "src_ip", "left")
            .select("src_ip", "k", scoring.diversity_value().alias("diversity"),
                    F.coalesce("top_threats", F.array().cast("array<string>")).alias("top_threats")))


def severity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: the severity component."""
    inputs = scoring.source_inputs(kept_alerts(Tables(spark, tables_dir)))
    from bastion.functions.text import py_round
    return inputs.select("src_ip", "severe", py_round(F.col("severe") / F.col("n"), 3)
                         .alias("severe_share"), scoring.severity_value().alias("severity"))


def persistence_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: the persistence component from its active span."""
    return scoring.persistence_score(scoring.source_inputs(kept_alerts(Tables(spark, tables_dir))))


def chain_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: the attack-chain component from the stages reached."""
    inputs = scoring.source_inputs(kept_alerts(Tables(spark, tables_dir)))
    return inputs.select("src_ip", "stages", scoring.chain_value().alias("chain"))


def payload_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: the payload component and its reasons."""
    kept = kept_alerts(Tables(spark, tables_dir))
    inputs = scoring.source_inputs(kept)
    scored = scoring.payload_component(inputs, evidence.packet_evidence(kept))
    return scored.select("src_ip", "payload", "payload_reasons")


def history_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source seen before the latest run: the history component and reasons."""
    return latest_history(Tables(spark, tables_dir))


SCORE_COLUMNS = ["src_ip", "attack_count", "k", "volume", "diversity", "severity", "persistence",
                 "chain", "payload", "base_score", "history_score", "final_score", "recommendation",
                 "stages", "payload_reasons", "reasons"]


def score_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every source with enough kept alerts: base, history and final score and tier, highest first."""
    scored = scored_sources(Tables(spark, tables_dir))
    return scored.orderBy(F.desc("final_score"), "first_ord").select(*SCORE_COLUMNS)


def recommendation_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to four reasons per scored source."""
    return scored_sources(Tables(spark, tables_dir)).select("src_ip", "final_score", "reasons")


def blocklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored sources recommended for blocking."""
    return scoring.blocklist(scored_sources(Tables(spark, tables_dir))).select(*SCORE_COLUMNS)


def tier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommended sources per tier and the top twenty with their worst severity."""
    t = Tables(spark, tables_dir)
    return scoring.tier_summary(computed_once(scoring.blocklist(scored_sources(t))), kept_alerts(t))


# ── history ──────────────────────────────────────────────────────

def run_cutoffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per recorded run, the time that separates its history from later runs."""
    t = Tables(spark, tables_dir)
    return history.run_cutoffs(t.ip_observations, t.ip_scores, t.executions)


def observation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier observations of each source as of the latest run's cutoff."""
    t = Tables(spark, tables_dir)
    run = history.latest_run(t.ip_observations, t.ip_scores, t.executions)
    return history.observation_history(t.ip_observations, run)


def score_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier scores of each source as of the latest run's cutoff."""
    t = Tables(spark, tables_dir)
    run = history.latest_run(t.ip_observations, t.ip_scores, t.executions)
    seen = history.observation_history(t.ip_observations, run)
    return history.score_history(t.ip_scores, run, seen)


def repeat_offenders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each source appeared on leaderboards, and when last."""
    return history.repeat_offenders(Tables(spark, tables_dir).top_attackers)


def recent_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten latest recorded runs."""
    return history.recent_runs(Tables(spark, tables_dir).top_attackers)


def run_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest run's leaderboard by rank."""
    return history.run_leaderboard(Tables(spark, tables_dir).top_attackers)


def all_time_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred sources with most alerts over all recorded runs."""
    return history.all_time_leaderboard(Tables(spark, tables_dir).top_attackers)


def score_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All score rows of the most active leaderboard sources, oldest first."""
    t = Tables(spark, tables_dir)
    top = history.all_time_leaderboard(t.top_attackers, k=10)
    return history.score_timeline(t.ip_scores, top)


# ── recommendations file, selection and reports ──────────────────

def normalize_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The recommendations export with aliased headers resolved."""
    return selection.normalize_recommendations(Tables(spark, tables_dir).advice_export)


def selected_targets(t: Tables) -> DataFrame:
    """The default target selection over the normalised export."""
    recs = selection.normalize_recommendations(t.advice_export)
    return selection.select_targets(recs, address_lists.allowlist_scan(t.allowlist_lines))


def select_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Block targets chosen from the export, with a skip reason for every other row."""
    return selected_targets(Tables(spark, tables_dir)).select(
        "row_no", "ip", "score", "selected", "skip_reason", "blocked_this_run")


def block_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The apply plan; also writes the target list, the plan JSON and the annotated selection."""
    sel = selected_targets(Tables(spark, tables_dir))
    plan = selection.block_plan(sel, apply=True)
    out = work_dir(spark, "block-plan")
    plan.select(F.explode("targets").alias("value")).coalesce(1).write.mode("overwrite").text(
        f"{out}/targets")
    plan.coalesce(1).write.mode("overwrite").json(f"{out}/plan")
    selection.block_plan(sel, apply=False).coalesce(1).write.mode("overwrite").json(f"{out}/dry_run")
    sel.write.mode("overwrite").parquet(f"{out}/selection")
    return spark.read.json(f"{out}/plan", schema=plan.schema)


def block_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Firewall blocklist entries from the selected targets."""
    plan = selection.block_plan(selected_targets(Tables(spark, tables_dir)), apply=True)
    month = DEFAULT_RUN_TIME.strftime("%Y-%m")
    return selection.block_entries(plan, description=f"{month} 自动封禁")


def daily_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Redacted report rows; the counts are written as a JSON report beside them."""
    rows = selection.report_rows(selected_targets(Tables(spark, tables_dir)))
    out = work_dir(spark, "daily-report")
    selection.report_counts(rows).coalesce(1).write.mode("overwrite").json(f"{out}/counts")
    return rows


def redact_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alert descriptions and packets with secrets, URLs and private addresses scrubbed."""
    alerts = Tables(spark, tables_dir).alert_log.select("row_ord", "description", "packet")
    return redaction.redact_table(alerts, ["description", "packet"])


def redact_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score snapshots as nested records, scrubbed for sharing."""
    scores = Tables(spark, tables_dir).ip_scores
    snapshot = F.struct(
        F.col("source_ip").alias("host"),
        F.struct("total_score", "base_score", "history_score", "final_score").alias("scores"),
        F.create_map(F.lit("recommendation"), F.col("recommendation"),
                     F.lit("execution_id"), F.col("execution_id")).alias("labels"),
        F.array(F.concat(F.lit("run "), F.col("execution_id"), F.lit(" scored "),
                         F.col("source_ip"))).alias("notes"))
    return redaction.redact_nested(scores.select("score_id", snapshot.alias("snapshot")))


# ── pseudonymised exchange ───────────────────────────────────────

def threat_severity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Threat names counted by the severity level their name implies."""
    return privacy.threat_severity(Tables(spark, tables_dir).alert_log).select("level", "n")


def pseudonym_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Salted pseudonymous actor ids and the addresses behind them."""
    return privacy.pseudonym_map(Tables(spark, tables_dir).alert_log, rules.DEFAULT_SALT)


def _profiles(t: Tables) -> DataFrame:
    top = toplists.top_sources(kept_alerts(t))
    return privacy.actor_profiles(t.alert_log, top, rules.DEFAULT_SALT)


def actor_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudonymised profiles of the top sources."""
    return _profiles(Tables(spark, tables_dir))


def sanitized_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-row overview for an outside reviewer, free of addresses and payloads."""
    t = Tables(spark, tables_dir)
    return privacy.sanitized_overview(t.alert_log, toplists.top_threats(kept_alerts(t)), _profiles(t))


def historical_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pseudonymised all-time heaviest leaderboard sources."""
    board = history.all_time_leaderboard(Tables(spark, tables_dir).top_attackers, k=50)
    return privacy.historical_actors(board, rules.DEFAULT_SALT)


def _resolved(t: Tables) -> DataFrame:
    return privacy.resolve_verdicts(t.actor_verdicts, privacy.pseudonym_map(t.alert_log, rules.DEFAULT_SALT))


def resolve_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outside verdicts mapped from actor ids back to addresses."""
    return _resolved(Tables(spark, tables_dir))


def merge_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blacklist entries with resolved verdicts upserted."""
    t = Tables(spark, tables_dir)
    return privacy.merge_verdicts(address_lists.blacklist_scan(t.blacklist_export), _resolved(t))


def verdict_feedback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review batch, the verdicts that changed the blacklist and those on unknown actors."""
    t = Tables(spark, tables_dir)
    return privacy.verdict_feedback(t.actor_verdicts, privacy.pseudonym_map(t.alert_log, rules.DEFAULT_SALT),
                                    address_lists.blacklist_scan(t.blacklist_export))


def outside_review_exchange(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reviewer's overview (no raw addresses) and return the blocklist after verdicts."""
    t = Tables(spark, tables_dir)
    overview = privacy.sanitized_overview(t.alert_log, toplists.top_threats(kept_alerts(t)), _profiles(t))
    out = work_dir(spark, "review-exchange")
    overview.coalesce(1).write.mode("overwrite").json(f"{out}/overview")
    return privacy.merge_verdicts(address_lists.blacklist_scan(t.blacklist_export), _resolved(t))


# ── threat model ─────────────────────────────────────────────────

def source_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: threat-model features from the leaderboard history."""
    return model.source_features(Tables(spark, tables_dir).top_attackers)


def risk_keyword_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source: risk keywords found in its recorded threat types."""
    return model.risk_keyword_feature(Tables(spark, tables_dir).top_attackers)


def weak_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weak persistent-attacker labels per source."""
    top = Tables(spark, tables_dir).top_attackers
    return model.weak_labels(model.source_features(top)).select("source_ip", "label", "rule")


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled sources split into train and test by class, with folds."""
    labelled = model.labelled_features(Tables(spark, tables_dir).top_attackers)
    return model.stratified_split(labelled).select("source_ip", "label", "split", "fold")


def train_threat_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train, save the model and its importances, and return the held-out metrics."""
    split = model.stratified_split(model.labelled_features(Tables(spark, tables_dir).top_attackers))
    out = work_dir(spark, "threat-model")
    metrics, importances, _ = model.train_threat_model(split, f"{out}/model")
    importances.coalesce(1).write.mode("overwrite").json(f"{out}/importances")
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def returning_attackers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chance that each known source attacks again within a week, now and as it was a week ago."""
    t = Tables(spark, tables_dir)
    return returning.returning_attackers(t.ip_observations, t.executions)


# ── alert exports ────────────────────────────────────────────────

def ingest_alert_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every export's alerts as one table partitioned by day, read back."""
    landed = alert_sources.ingest_alert_exports(Tables(spark, tables_dir).alert_log)
    out = work_dir(spark, "alerts")
    alert_sources.write_alerts(landed, out)
    cols = ["row_ord", "source_file", "dialect", "day", "time", "src_ip", "threat_type", "severity",
            "url", "packet"]
    return spark.read.parquet(out).select(*cols)


WINDOW_AS_OF = dt.datetime(2026, 3, 8, 8, 30, 0)


def window_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alerts of the previous local day before a run."""
    start, end = alert_sources.day_window(WINDOW_AS_OF, "previous_day")
    return alert_sources.window_scan(Tables(spark, tables_dir).alert_log, start, end).select("row_ord", "time")


EXPORT_START = dt.datetime(2026, 3, 1)
EXPORT_END = dt.datetime(2026, 3, 29)


def segmented_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan 10,000-row segments over the alert range, write them with a manifest."""
    alerts = Tables(spark, tables_dir).alert_log
    segments = alert_sources.row_budget_segments(alerts, EXPORT_START, EXPORT_END)
    segments = computed_once(segments)
    alert_sources.segmented_export(alerts, segments, work_dir(spark, "segments"))
    return segments


def processed_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the kept alerts as CSV and return the file read back."""
    out = work_dir(spark, "processed")
    kept = kept_alerts(Tables(spark, tables_dir))
    alert_sources.write_csv(kept, out)
    back = alert_sources.read_csv(spark, out, kept.columns)
    return back.select(F.col("row_ord").cast("bigint").alias("row_ord"), "src_ip", "threat_type",
                       "url", "packet")


# ── history maintenance and recording ────────────────────────────

def reconcile_blocked(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the reconciled leaderboard as a new snapshot, with the number of matched rows, and return it."""
    t = Tables(spark, tables_dir)
    rec = history.reconcile_blocked(t.top_attackers, address_lists.blocked_export_scan(t.blacklist_export))
    out = work_dir(spark, "top-attackers")
    written = _kept_as(rec, f"{out}/snapshot")
    _report(written.agg(F.count_if("matched").alias("matched_rows")), f"{out}/matched")
    return written.select("entry_id", "source_ip", "real_block", "matched")


RETENTION_AS_OF = dt.datetime(2026, 3, 29)


def apply_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the leaderboard without rows older than 30 days as a new snapshot, with the number of removed rows.

    Both row counts come from the files' footers, so the rows are read once and
    the cutoff still reaches the scan.
    """
    top = Tables(spark, tables_dir).top_attackers
    out = work_dir(spark, "retention")
    kept = _kept_as(history.apply_retention(top, "execution_time", RETENTION_AS_OF, 30), f"{out}/top_attackers")
    _report(spark.range(1).select(F.lit(top.count() - kept.count()).alias("removed")), f"{out}/removed")
    return kept.select("entry_id", "execution_id", "execution_time")


def conform_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each history table under the current schema; report rows and filled-in columns."""
    t = Tables(spark, tables_dir)
    out_dir = work_dir(spark, "conformed-history")
    rows = []
    for name, schema in CURRENT_HISTORY_SCHEMAS.items():
        df = getattr(t, name)
        filled = [f.name for f in schema.fields if f.name not in df.columns]
        conformed = _kept_as(history.conform(df, schema, HISTORY_DEFAULTS), f"{out_dir}/{name}")
        rows.append(conformed.agg(F.count(F.lit(1)).alias("rows"))
                    .select(F.lit(name).alias("table"), "rows",
                            F.array(*[F.lit(c) for c in filled]).cast("array<string>")
                            .alias("filled_columns")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def _run_alerts(t: Tables, run_time: dt.datetime = DEFAULT_RUN_TIME) -> DataFrame:
    """Kept alerts of the run's window (the previous day)."""
    start, end = alert_sources.day_window(run_time, "previous_day")
    return exclusions.exclude_sources(alert_sources.window_scan(t.alert_log, start, end), exclusion_entries(t))


def _run_inputs(t: Tables, run_id: str = DEFAULT_RUN_ID, run_time: dt.datetime = DEFAULT_RUN_TIME):
    """Kept alerts of the run's window and its scores with history, which are computed once for all recorded rows."""
    kept = _run_alerts(t, run_time)
    run = history.new_run(t.spark, run_id, run_time)
    return kept, computed_once(daily_run.score_run(kept, t.ip_observations, t.ip_scores, run))


def record_top_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leaderboard table with the run's rows replaced; only these are written."""
    t = Tables(spark, tables_dir)
    kept = _run_alerts(t)
    blocked = address_lists.blocked_export_scan(t.blacklist_export)
    rows = daily_run.top_source_rows(kept, blocked, DEFAULT_RUN_ID, DEFAULT_RUN_TIME,
                                     DEFAULT_RUN_SOURCE, t.top_attackers)
    table = daily_run.record_rows(t.top_attackers, rows, DEFAULT_RUN_ID, f"{work_dir(spark, 'history')}/top_attackers")
    return history.reconcile_blocked(table, blocked).drop("matched")


def record_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation table with the run's rows replaced; only these are written."""
    t = Tables(spark, tables_dir)
    kept, scored = _run_inputs(t)
    rows = daily_run.observation_rows(scored, kept, DEFAULT_RUN_ID, DEFAULT_RUN_TIME, t.ip_observations)
    return daily_run.record_rows(t.ip_observations, rows, DEFAULT_RUN_ID, f"{work_dir(spark, 'history')}/ip_observations")


def record_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The score table with the run's rows replaced; only these are written."""
    t = Tables(spark, tables_dir)
    kept, scored = _run_inputs(t)
    rows = daily_run.score_rows(scored, scoring.blocklist(scored), DEFAULT_RUN_ID, DEFAULT_RUN_TIME,
                                t.ip_scores)
    return daily_run.record_rows(t.ip_scores, rows, DEFAULT_RUN_ID, f"{work_dir(spark, 'history')}/ip_scores")


def record_run_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-record the latest run's own rows and show that the tables do not change."""
    t = Tables(spark, tables_dir)
    run_id = t.top_attackers.agg(F.max_by("execution_id", F.struct("execution_time", "execution_id"))
                                 .alias("r")).first()["r"]
    before = {"top_attackers": t.top_attackers, "ip_observations": t.ip_observations,
              "ip_scores": t.ip_scores}
    again = {name: df.filter(F.col("execution_id") == run_id) for name, df in before.items()}
    tables = daily_run.record_run(before["top_attackers"], before["ip_observations"],
                                  before["ip_scores"], again["top_attackers"],
                                  again["ip_observations"], again["ip_scores"], run_id)
    written = daily_run.write_history(tables, work_dir(spark, "history"))
    out = None
    for name in before:
        rows_before = constant(before[name].agg(F.count(F.lit(1)).alias("rows_before")))
        row = (written[name].agg(F.count(F.lit(1)).alias("rows_after"),
                                 F.count_if(F.col("execution_id") == run_id).alias("run_rows"))
               .withColumn("rows_before", rows_before)
               .select(F.lit(name).alias("table"), F.lit(run_id).alias("execution_id"),
                       "rows_before", "rows_after", "run_rows"))
        out = row if out is None else out.unionByName(row)
    return out


def daily_block_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled run: score yesterday's kept alerts with history, record it, return the blocklist.

    The run's rows are written by run id, so a rerun replaces its own rows only.
    """
    t = Tables(spark, tables_dir)
    kept, scored = _run_inputs(t)
    recommended = scoring.blocklist(scored)
    blocked = address_lists.blocked_export_scan(t.blacklist_export)
    rows = {
        "top_attackers": daily_run.top_source_rows(kept, blocked, DEFAULT_RUN_ID, DEFAULT_RUN_TIME, DEFAULT_RUN_SOURCE,
                                                   t.top_attackers),
        "ip_observations": daily_run.observation_rows(scored, kept, DEFAULT_RUN_ID, DEFAULT_RUN_TIME, t.ip_observations),
        "ip_scores": daily_run.score_rows(scored, recommended, DEFAULT_RUN_ID, DEFAULT_RUN_TIME, t.ip_scores)}
    out = work_dir(spark, "history")
    for name, new in rows.items():
        daily_run.write_run_rows(new, f"{out}/{name}")
    return recommended.select(*SCORE_COLUMNS)


def _recommendations(t: Tables) -> DataFrame:
    """Recommended sources in the layout of the recommendations file."""
    recommended = computed_once(scoring.blocklist(scored_sources(t)))
    alerts = exclusions.narrow_to_sources(kept_alerts(t), recommended)
    return daily_run.recommendation_export(recommended, evidence.alert_cards(alerts), scoring.persistence_score(recommended))


def recommendation_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the recommendations file (CSV) and return its rows."""
    out = work_dir(spark, "recommendations")
    rows = _kept_as(_recommendations(Tables(spark, tables_dir)), f"{out}/rows")
    alert_sources.write_csv(rows, f"{out}/file")
    return rows


def full_block_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From delivered alerts to firewall entries: score, write the recommendations file, select from it, report.

    The file's rows are numbered from the highest score down, which is the order
    in which targets are selected. Plan and report counts are written beside it.
    """
    t = Tables(spark, tables_dir)
    out = work_dir(spark, "block-run")
    rows = global_index(_recommendations(t), [F.col("final_score").cast("double").desc(), F.col("ip")], "row_no")
    alert_sources.write_csv(rows, f"{out}/recommendations")
    read = alert_sources.read_csv(spark, f"{out}/recommendations", rows.columns)
    chosen = selection.select_targets(
        selection.normalize_recommendations(read.withColumn("row_no", F.col("row_no").cast("bigint"))),
        address_lists.allowlist_scan(t.allowlist_lines))
    chosen = _kept_as(chosen, f"{out}/selection")
    plan = selection.block_plan(chosen, apply=True)
    _report(plan, f"{out}/plan")
    report = _kept_as(selection.report_rows(chosen), f"{out}/report")
    _report(selection.report_counts(report), f"{out}/counts")
    return selection.block_entries(plan, description=f"{DEFAULT_RUN_TIME:%Y-%m} 自动封禁")


# ── many days ────────────────────────────────────────────────────

def daily_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores and blocklist membership of consecutive daily runs, per day and source."""
    t = Tables(spark, tables_dir)
    return daily.daily_backfill(t.alert_log, exclusion_entries(t))


def late_alert_rescore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Record the daily runs as they saw the alerts in time, then rerun the days that late alerts touch."""
    t = Tables(spark, tables_dir)
    entries = exclusion_entries(t)
    out = work_dir(spark, "late-alerts")
    daily.record_days(daily.daily_backfill(t.alert_log.filter(~daily.is_late()), entries), f"{out}/recorded")
    return daily.rescore_late_days(t.alert_log, entries, f"{out}/recorded", out)


def incremental_blocklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily runs as a restartable stream over the alert files."""
    t = Tables(spark, tables_dir)
    state = work_dir(spark, "incremental")
    return daily.incremental_blocklist(spark, table_path(tables_dir, "alert_log"),
                                       exclusion_entries(t), state)
