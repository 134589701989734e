"""Target selection from a recommendations export, block plans and reports.

The export is raw text with aliased headers. Selection keeps the first
``max_targets`` eligible rows in file order: the cut is found by a top-k
over the eligible rows (at most ``max_targets`` of them reach one task),
and its last row number is read back as a constant boundary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bastion.functions import rules
from bastion.functions.scalars import constant
from bastion.functions.text import blank_to_null, clip_text, strip, truthy
from bastion.operators.redaction import redact_text

NORMALIZED_FIELDS = ["ip", "recommendation", "final_score", "base_score", "history_score",
                     "attack_count", "threat_types", "severity", "attack_chain", "evidence_summary",
                     "sample_urls", "historical_occurrences", "recommendation_reasons",
                     "source_report", "already_blacklisted", "blocked_this_run"]

# Header aliases of each normalised field, in the order they are tried.
FIELD_ALIASES = {
    "ip": ["ip", "src_ip"],
    "recommendation": ["recommendation", "advice_zh"],
    "final_score": ["final_score", "score_zh"],
    "base_score": ["base_score"],
    "history_score": ["history_score"],
    "attack_count": ["attack_count_zh"],
    "threat_types": ["main_threats_zh", "threat_types_zh"],
    "severity": ["max_severity_zh"],
    "attack_chain": ["attack_chain_zh"],
    "sample_urls": ["sample_url_zh"],
    "historical_occurrences": ["history_count_zh"],
    "recommendation_reasons": ["recommendation_reasons"],
    "source_report": ["source_report"],
    "already_blacklisted": ["in_blacklist_zh"],
    "blocked_this_run": ["blocked_this_run"],
}
EVIDENCE_PARTS = ["sample_desc_zh", "payload_risk_zh"]
TEXT_LIMIT = 500


def _first_nonblank(df: DataFrame, aliases):
    present = [a for a in aliases if a in df.columns]
    if not present:
        return F.lit(None).cast("string")
    return F.coalesce(*[blank_to_null(a) for a in present])


def normalize_recommendations(raw: DataFrame) -> DataFrame:
    """One typed-as-text row per export row, each field its first non-blank alias."""
    f = {name: _first_nonblank(raw, aliases) for name, aliases in FIELD_ALIASES.items()}
    f["base_score"] = F.coalesce(f["base_score"], f["final_score"])
    f["already_blacklisted"] = F.coalesce(F.lower(f["already_blacklisted"]), F.lit("false"))
    f["blocked_this_run"] = F.coalesce(F.lower(f["blocked_this_run"]), F.lit("false"))
    parts = [blank_to_null(p) for p in EVIDENCE_PARTS if p in raw.columns]
    evidence = F.concat_ws(" | ", *parts) if parts else F.lit("")
    f["evidence_summary"] = clip_text(evidence, TEXT_LIMIT)
    f["sample_urls"] = clip_text(f["sample_urls"], TEXT_LIMIT)
    cols = [F.coalesce(f[n], F.lit("")).alias(n) for n in NORMALIZED_FIELDS]
    return raw.select("row_no", *cols)


def select_targets(recs: DataFrame, allowlist: DataFrame, levels=tuple(rules.SELECT_LEVELS),
                   min_score: int = rules.SELECT_MIN_SCORE,
                   max_targets: int = rules.SELECT_MAX_TARGETS) -> DataFrame:
    """Choose block targets in row order; every other row gets its skip reason."""
    listed = allowlist.select(F.col("ip").alias("_allow_ip"), F.lit(True).alias("_allowed")).distinct()
    score = F.coalesce(F.col("final_score").try_cast("double").try_cast("int"), F.lit(0))
    df = (recs.join(listed, recs["ip"] == listed["_allow_ip"], "left")
          .withColumn("score", score)
          .withColumn("_passes", F.col("recommendation").isin(list(levels))
                      & (F.col("score") >= min_score)
                      & ~truthy("already_blacklisted", rules.TRUTHY_SELECTION)
                      & ~F.coalesce("_allowed", F.lit(False))))
    eligible = df.filter(F.col("_passes") & (strip("ip") != ""))
    cut = (eligible.select("row_no").orderBy("row_no").limit(max_targets)
           .agg(F.count(F.lit(1)).alias("_taken"), F.max("row_no").alias("_last")))
    bound = F.when(F.col("_taken") >= max_targets, F.col("_last"))
    df = df.withColumn("_bound", constant(cut.select(bound.alias("_bound"))))
    over = F.col("_bound").isNotNull() & (F.col("row_no") > F.col("_bound"))
    reason = (F.when(~F.col("recommendation").isin(list(levels)), F.lit("recommendation_not_blocked"))
              .when(F.col("score") < min_score, F.lit("below_min_final_score"))
              .when(truthy("already_blacklisted", rules.TRUTHY_SELECTION), F.lit("already_blacklisted"))
              .when(F.coalesce("_allowed", F.lit(False)), F.lit("whitelisted"))
              .when(over, F.lit("max_targets_exceeded"))
              .when(strip("ip") == "", F.lit("missing_ip"))
              .otherwise(F.lit("")))
    out = df.withColumn("skip_reason", reason).withColumn("selected", F.col("skip_reason") == "")
    return (out.withColumn("blocked_this_run",
                           F.when(F.col("selected"), F.lit("true")).otherwise(F.col("blocked_this_run")))
            .drop("_allow_ip", "_allowed", "_passes", "_bound"))


def block_plan(selection: DataFrame, apply: bool = True) -> DataFrame:
    """The target list in row order, its size and the apply status."""
    # At most max_targets rows are selected, so the list is bounded.
    targets = F.transform(F.array_sort(F.collect_list(
        F.when(F.col("selected"), F.struct("row_no", "ip")))), lambda s: s["ip"])
    plan = selection.agg(F.count_if("selected").alias("n_targets"), targets.alias("targets"))
    if apply:
        status = F.when(F.col("n_targets") == 0, F.lit("refused")).otherwise(F.lit("ready"))
        reason = F.when(F.col("n_targets") == 0, F.lit("no_targets")).otherwise(F.lit(""))
    else:
        status, reason = F.lit("not_requested"), F.lit("")
    return plan.select("n_targets", "targets", status.alias("status"), reason.alias("reason"))


def block_entries(plan: DataFrame, extra: DataFrame | None = None,
                  description: str = "自动封禁") -> DataFrame:
    """Firewall blocklist entries: trimmed, blanks and repeats dropped, first seen kept.

    ``description`` is prefixed with the run month by the caller (e.g. '2026-03 自动封禁').
    """
    entries = plan.select(F.posexplode("targets").alias("pos", "url")).select(
        F.lit(0).alias("src"), "pos", strip("url").alias("url"))
    if extra is not None:
        entries = entries.unionByName(extra.select(F.lit(1).alias("src"), F.col("pos"),
                                                   strip("url").alias("url")))
    firsts = (entries.filter(F.col("url").isNotNull() & (F.col("url") != ""))
              .groupBy("url").agg(F.min(F.struct("src", "pos")).alias("first")))
    # Target lists are bounded by the selection cap, so one ordered task suffices.
    seq = F.row_number().over(Window.orderBy("first")).cast("int")
    return firsts.select(seq.alias("seq"), "url", F.lit("BLACK").alias("type"),
                         F.lit(description).alias("description"))


REPORT_TEXT_FIELDS = ["ip", "recommendation", "final_score", "threat_types", "evidence_summary",
                      "sample_urls", "skip_reason"]


def report_rows(selection: DataFrame) -> DataFrame:
    """Per selection row: its kind (blocked, skipped, candidate) and redacted evidence."""
    kind = (F.when(truthy("blocked_this_run", rules.TRUTHY_SELECTION), F.lit("blocked"))
            .when(strip("skip_reason") != "", F.lit("skipped")).otherwise(F.lit("candidate")))
    with_kind = selection.withColumn("kind", kind)
    return with_kind.select("row_no", "kind", *[redact_text(c).alias(c) for c in REPORT_TEXT_FIELDS])


def report_counts(rows: DataFrame) -> DataFrame:
    """Candidate, blocked and skipped counts of a report."""
    return rows.agg(F.count(F.lit(1)).alias("candidate_ip_count"),
                    F.count_if(F.col("kind") == "blocked").alias("blocked_count"),
                    F.count_if(F.col("kind") == "skipped").alias("skipped_count"))
