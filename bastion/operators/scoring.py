"""Risk scoring of kept sources.

One wide aggregation per source computes every current-risk input (counts,
severe rows, time span, stages, URL signals); the global normalisers are a
one-row aggregate computed first and read as constants. Sums follow the rule order exactly and
rounding is Python's, so tiers land on the same side of each threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bastion.functions import rules
from bastion.functions.scalars import with_constants
from bastion.functions.text import contains_any, first_match, py_round, seconds_between
from bastion.operators.evidence import packet_samples
from bastion.operators.exclusions import narrow_to_sources
from bastion.session import computed_once


def _sources(kept: DataFrame) -> DataFrame:
    return kept.filter(F.col("src_ip").isNotNull())


def score_stage(threat_col="threat_type"):
    """The scoring stage a threat name reaches (first matching stage), or null."""
    return first_match(F.lower(F.col(threat_col)), rules.SCORE_CHAIN_STAGES)


def _largest(per_source: DataFrame) -> DataFrame:
    return per_source.agg(F.coalesce(F.max("n"), F.lit(0)).alias("max_attacks"),
                          F.coalesce(F.max("k"), F.lit(0)).alias("max_diversity"))


def score_normalizers(kept: DataFrame) -> DataFrame:
    """Largest per-source alert count and distinct-threat count over all kept sources."""
    return _largest(_sources(kept).groupBy("src_ip").agg(F.count(F.lit(1)).alias("n"),
                                                         F.count_distinct("threat_type").alias("k")))


def source_inputs(kept: DataFrame) -> DataFrame:
    """One row per kept source with every current-risk input of the score."""
    url_flags = [F.coalesce(F.bool_or(contains_any(F.col("url"), words, ignore_case=ci)), F.lit(False)).alias(f"url_sig{i}")
                 for i, (_, _, words, ci) in enumerate(rules.URL_SIGNALS)]
    severe = contains_any(F.col("severity"), rules.SEVERE_WORDS)
    return (_sources(kept).groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("threat_type").alias("k"),
        F.count_if(F.coalesce(severe, F.lit(False))).alias("severe"),
        F.count("time").alias("n_times"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        F.array_sort(F.collect_set(score_stage())).alias("stages"),
        F.min("row_ord").alias("first_ord"),
        *url_flags))


def top_threats_per_source(kept: DataFrame, k: int = 5) -> DataFrame:
    """Each source's k most frequent threat types (ties to the first seen)."""
    counts = (_sources(kept).filter(F.col("threat_type").isNotNull())
              .groupBy("src_ip", "threat_type")
              .agg(F.count(F.lit(1)).alias("n"), F.min("row_ord").alias("first_ord")))
    w = Window.partitionBy("src_ip").orderBy(F.desc("n"), F.asc("first_ord"))
    top = counts.withColumn("i", F.row_number().over(w)).filter(F.col("i") <= k)
    return (top.groupBy("src_ip")
            .agg(F.transform(F.array_sort(F.collect_list(F.struct("i", "threat_type"))),
                             lambda s: s["threat_type"]).alias("top_threats")))


def volume_score(inputs: DataFrame, norm: DataFrame) -> DataFrame:
    vol = py_round(F.col("n") / F.greatest(F.col("max_attacks"), F.lit(1)) * rules.WEIGHT_VOLUME, 1)
    return with_constants(inputs, norm).select("src_ip", "n", vol.alias("volume"))


def diversity_value():
    ratio = F.least(F.col("k") / F.greatest(F.col("max_diversity"), F.lit(1)), F.lit(1.0))
    return py_round(ratio * rules.WEIGHT_DIVERSITY, 1)


def severity_value():
    return py_round(F.col("severe") / F.col("n") * rules.WEIGHT_SEVERITY, 1)


def persistence_raw():
    """Unrounded persistence points, by the span between first and last alert."""
    hours = seconds_between("first_seen", "last_seen") / 3600.0
    w = float(rules.WEIGHT_PERSISTENCE)
    by_span = (F.when(hours > 24, F.lit(w)).when(hours > 6, F.lit(w) * 0.7)
               .when(hours > 1, F.lit(w) * 0.4).otherwise(F.lit(w) * 0.1))
    return F.when(F.col("n_times") >= 2, by_span).otherwise(F.lit(0.0))


def chain_value():
    return F.least(F.size("stages") / 4.0, F.lit(1.0)) * rules.WEIGHT_CHAIN


def persistence_score(inputs: DataFrame) -> DataFrame:
    fmt = "MM-dd HH:mm"
    return inputs.select("src_ip", "first_seen", "last_seen",
                         py_round(persistence_raw(), 1).alias("persistence"),
                         F.date_format("first_seen", fmt).alias("first_label"),
                         F.date_format("last_seen", fmt).alias("last_label"))


def payload_component(inputs: DataFrame, packets: DataFrame | None) -> DataFrame:
    """Payload points (capped at 10) and reasons from URL, request and user-agent signals."""
    url_pts = [F.when(F.col(f"url_sig{i}"), F.lit(p)).otherwise(F.lit(0))
               for i, (p, _, _, _) in enumerate(rules.URL_SIGNALS)]
    url_reasons = [F.when(F.col(f"url_sig{i}"), F.lit(r))
                   for i, (_, r, _, _) in enumerate(rules.URL_SIGNALS)]
    df = inputs
    if packets is not None:
        b_pts, b_reason, b_words = rules.BACKUP_SIGNAL
        tools = packets.select(
            "src_ip",
            F.exists(F.coalesce("sample_requests", F.array()),
                     lambda r: F.coalesce(contains_any(r["url"], b_words, ignore_case=True), F.lit(False)))
            .alias("backup_sig"),
            F.filter(F.coalesce("top_user_agents", F.array()),
                     lambda a: contains_any(F.lower(a["value"]), rules.ATTACK_TOOLS))
            .alias("_tool_agents"))
        df = df.join(tools, "src_ip", "left")
        tool_hit = F.size(F.coalesce("_tool_agents", F.array())) > 0
        backup = F.coalesce("backup_sig", F.lit(False))
        url_pts += [F.when(backup, F.lit(b_pts)).otherwise(F.lit(0)),
                    F.when(tool_hit, F.lit(rules.TOOL_SIGNAL_POINTS)).otherwise(F.lit(0))]
        url_reasons += [F.when(backup, F.lit(b_reason)),
                        F.when(tool_hit, F.concat(F.lit(rules.TOOL_SIGNAL_PREFIX),
                                                  F.substring(F.element_at("_tool_agents", 1)["value"],
                                                              1, 50)))]
    total = url_pts[0]
    for p in url_pts[1:]:
        total = total + p
    return df.withColumn("payload", F.least(total, F.lit(rules.WEIGHT_PAYLOAD)).cast("int")) \
        .withColumn("payload_reasons", F.array_compact(F.array(*url_reasons)))


def tier_of(score_col):
    expr = None
    for threshold, tier in rules.TIERS:
        cond = F.col(score_col) >= threshold
        expr = F.when(cond, F.lit(tier)) if expr is None else expr.when(cond, F.lit(tier))
    return expr.otherwise(F.lit(rules.TIER_OBSERVE))


def score_sources(kept: DataFrame, history: DataFrame | None = None, min_attacks: int = rules.MIN_ATTACKS,
                  min_score: float = 0.0, segment_of=None, read_packets: bool = False) -> DataFrame:
    """Score every source with at least ``min_attacks`` kept alerts.

    base is the rounded sum of the six current-risk components; final adds
    the history component (0-15) and is capped at 100. The normalisers are
    taken over all kept sources before the minimum-alert filter. With
    ``read_packets`` the packets of the sources that pass it are parsed for
    attack tools and backup files. The alerts are read once for the scores'
    inputs and once for the packets. Inputs and history are kept (one row per
    source), so that no task holds their sorts beside those of the packets.

    ``segment_of`` scores many reports at once: it maps the source key to
    its report (for example the day in a 'day|address' key), and the
    normalisers are then taken per report.
    """
    inputs = computed_once(source_inputs(kept))
    eligible = inputs.filter(F.col("n") >= min_attacks)
    if segment_of is None:
        scaled = with_constants(eligible, _largest(inputs))
    else:
        norm = (inputs.groupBy(segment_of(F.col("src_ip")).alias("_seg"))
                .agg(F.max("n").alias("max_attacks"), F.max("k").alias("max_diversity")))
        scaled = eligible.withColumn("_seg", segment_of(F.col("src_ip"))).join(norm, "_seg")
    packets = packet_samples(narrow_to_sources(kept, eligible)) if read_packets else None
    df = payload_component(scaled, packets)
    df = (df.withColumn("volume", py_round(F.col("n") / F.greatest(F.col("max_attacks"), F.lit(1))
                                           * rules.WEIGHT_VOLUME, 1))
          .withColumn("diversity", diversity_value())
          .withColumn("severity", severity_value())
          .withColumn("persistence_raw", persistence_raw())
          .withColumn("chain", chain_value()))
    raw = (F.col("volume") + F.col("diversity") + F.col("severity") + F.col("persistence_raw")
           + F.col("chain") + F.col("payload"))
    df = df.withColumn("base_score", py_round(raw, 1))
    if history is not None:
        hist = computed_once(history.withColumnRenamed("source_ip", "src_ip"))
        df = df.join(hist, "src_ip", "left")
    else:
        df = (df.withColumn("history_score", F.lit(None).cast("int"))
              .withColumn("history_reasons", F.lit(None).cast("array<string>"))
              .withColumn("historical_occurrences", F.lit(None).cast("bigint"))
              .withColumn("times_recommended", F.lit(None).cast("bigint")))
    df = (df.withColumn("history_score", F.coalesce("history_score", F.lit(0)))
          .withColumn("history_reasons", F.coalesce("history_reasons", F.array().cast("array<string>")))
          .withColumn("final_score",
                      F.least(F.lit(100.0), py_round(F.col("base_score") + F.col("history_score"), 1)))
          .withColumn("recommendation", tier_of("final_score"))
          .withColumn("persistence", py_round(F.col("persistence_raw"), 1))
          .withColumn("chain", py_round(F.col("chain"), 1)))
    df = df.withColumn("reasons", recommendation_reasons_expr()) \
        .withColumn("attack_count", F.col("n"))
    return df.filter(F.col("final_score") >= min_score)


def recommendation_reasons_expr():
    """Up to four distinct reasons: counts, first stages, first payload reason, history."""
    counts = F.when(F.col("k") > 0, F.format_string("累计 %d 次攻击，覆盖 %d 种威胁类型", "n", "k")) \
        .otherwise(F.format_string("累计 %d 次攻击", "n"))
    stages = F.when(F.size("stages") > 0,
                    F.concat(F.lit("攻击链覆盖"), F.array_join(F.slice("stages", 1, 3), "、")))
    first_payload = F.get(F.col("payload_reasons"), 0)
    parts = F.concat(F.array_compact(F.array(counts, stages, first_payload)),
                     F.coalesce(F.col("history_reasons"), F.array().cast("array<string>")))
    return F.slice(F.array_distinct(parts), 1, 4)


def is_recommended():
    """Base at least 15, final at least 25, and real current risk (history alone never counts)."""
    current_risk = ((F.col("severity") > 0) | (F.col("payload") > 0)
                    | F.exists("stages", lambda s: s != rules.RECON_STAGE))
    return ((F.col("base_score") >= rules.RECOMMEND_MIN_BASE)
            & (F.col("final_score") >= F.col("_min_final")) & current_risk)


def blocklist(scored: DataFrame, min_score: float = rules.RECOMMEND_MIN_FINAL) -> DataFrame:
    """Scored sources recommended for blocking."""
    return (scored.withColumn("_min_final", F.lit(float(min_score)))
            .filter(is_recommended()).drop("_min_final")
            .withColumn("is_recommended", F.lit(True)))


def tier_summary(recommended: DataFrame, kept: DataFrame, k: int = 20) -> DataFrame:
    """Recommended sources per tier, and the top k with their worst severity.

    Every tier has a row; one without a top source has it alone, with the
    source's columns null. Only the top k sources' alerts are read for severities (a semi-join on
    at most k addresses), and each keeps its distinct severity values.
    """
    counts = recommended.groupBy("recommendation").agg(F.count(F.lit(1)).alias("n_in_tier"))
    top = (recommended.select("src_ip", "final_score", "attack_count", "recommendation", "first_ord")
           .orderBy(F.desc("final_score"), F.asc("first_ord")).limit(k))
    levels = (kept.select("src_ip", "severity")
              .join(F.broadcast(top.select("src_ip")), "src_ip", "left_semi")
              .groupBy("src_ip").agg(F.collect_set("severity").alias("lv")))
    worst = F.get(F.filter(F.array(*[F.lit(s) for s in rules.WORST_SEVERITY_ORDER]),
                           lambda s: F.array_contains(F.col("lv"), s)), 0)
    ranked = (top.join(levels, "src_ip", "left")
              .withColumn("rank", F.row_number().over(Window.orderBy(F.desc("final_score"),
                                                                     F.asc("first_ord")))
                          .cast("int"))
              .withColumn("worst_severity", F.coalesce(worst, F.lit(""))))
    return (counts.join(ranked, "recommendation", "left")
            .select("rank", "src_ip", "final_score", "attack_count", "recommendation",
                    "worst_severity", "n_in_tier"))
