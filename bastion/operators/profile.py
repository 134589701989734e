"""Report-level profiles over all alerts (unfiltered by the exclusion list).

Each profile is one aggregation pass; one-row totals are joined back as a
one-row cross join, which is a broadcast of a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bastion.functions import rules
from bastion.functions.scalars import constant, with_constants
from bastion.functions.ordering import global_index
from bastion.functions.text import contains_any, py_round, seconds_between, strip
from bastion.operators.toplists import ranked_top
from bastion.session import computed_once


# ── outcomes ─────────────────────────────────────────────────────

def outcome_class(result_col="attack_result"):
    """Outcome class of an attack-result text."""
    t = strip(result_col)
    low = F.lower(t)
    expr = F.when(t.isNull() | (t == "") | t.isin(rules.OUTCOME_UNKNOWN_VALUES),
                  F.lit(rules.UNKNOWN))
    for label, words in rules.OUTCOME_RULES:
        expr = expr.when(contains_any(low, words), F.lit(label))
    return expr.otherwise(F.substring(t, 1, 30))


def outcome_distribution(alerts: DataFrame) -> DataFrame:
    """Counts and shares of each outcome class over all alerts."""
    counts = alerts.groupBy(outcome_class().alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
    total = alerts.agg(F.count(F.lit(1)).alias("total"))
    return counts.select("outcome", "n", py_round(F.col("n") / constant(total), 4).alias("share"))


def successful_sources(alerts: DataFrame) -> DataFrame:
    """Distinct sources with a successful attack, numbered in first-seen order."""
    firsts = (alerts.filter(F.col("src_ip").isNotNull() & (outcome_class() == rules.OUTCOME_SUCCESS))
              .groupBy("src_ip").agg(F.min("row_ord").alias("first_row_ord")))
    return global_index(firsts, [F.col("first_row_ord")], "seen_rank") \
        .select("src_ip", "first_row_ord", "seen_rank")


# ── URL targets ──────────────────────────────────────────────────

def url_parts(alerts: DataFrame) -> DataFrame:
    """Authority and path of each usable URL (absolute, host/path or bare path)."""
    u = strip("url")
    usable = u.isNotNull() & (u != "") & ~u.isin("~", "-")
    full = F.when(u.contains("://"), u).otherwise(F.concat(F.lit("http://"), u))
    rest = F.expr("substring(_full, instr(_full, '://') + 3)")
    return (alerts.filter(usable)
            .select("row_ord", full.alias("_full"))
            .select("row_ord", rest.alias("_rest"))
            .select("row_ord",
                    F.regexp_extract("_rest", r"^[^/?#]*", 0).alias("authority"),
                    F.regexp_extract("_rest", r"^[^/?#]*([^?#]*)", 1).alias("_path"))
            .select("row_ord", "authority",
                    F.regexp_replace("_path", r";[^/]*$", "").alias("_path"))
            .select("row_ord", "authority",
                    F.when(F.col("_path") == "", F.lit("/")).otherwise(F.col("_path")).alias("path")))


def _top_with_distinct(counts: DataFrame, key: str, k: int) -> DataFrame:
    distinct = counts.agg(F.count(F.lit(1)).alias("distinct_n"))
    top = ranked_top(counts, k, [F.desc("n"), F.asc("first_ord")])
    return top.withColumn("distinct_n", constant(distinct))


def target_paths(alerts: DataFrame, k: int = 20) -> DataFrame:
    """The k most requested URL paths, with the number of distinct paths."""
    counts = url_parts(alerts).groupBy("path").agg(F.count(F.lit(1)).alias("n"),
                                                   F.min("row_ord").alias("first_ord"))
    return _top_with_distinct(counts, "path", k) \
        .select("rank", "path", "n", F.col("distinct_n").alias("distinct_paths"))


def path_template(path_col):
    """Right after a slash, digits become ':id', 32 or more hex characters ':hash', and a UUID ':uuid', in this order."""
    p = F.regexp_replace(path_col, r"(?U)/\d+", "/:id")
    p = F.regexp_replace(p, "/[0-9a-f]{32,}", "/:hash")
    return F.regexp_replace(p, "/[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", "/:uuid")


def endpoint_patterns(alerts: DataFrame, k: int = 15) -> DataFrame:
    """The k most frequent path templates, with the number of distinct templates."""
    counts = (url_parts(alerts).groupBy(path_template(F.col("path")).alias("pattern"))
              .agg(F.count(F.lit(1)).alias("n"), F.min("row_ord").alias("first_ord")))
    return _top_with_distinct(counts, "pattern", k) \
        .select("rank", "pattern", "n", F.col("distinct_n").alias("distinct_patterns"))


def target_hosts(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The k most attacked hosts: the URL authority, else the first path segment."""
    first_segment = F.get(F.filter(F.split(F.col("path"), "/"), lambda s: s != ""), 0)
    host = F.when(F.col("authority") != "", F.col("authority")).otherwise(first_segment)
    counts = (url_parts(alerts).select("row_ord", host.alias("host"))
              .filter(F.col("host").isNotNull() & (F.col("host") != "")
                      & ~F.col("host").rlike(r"^\p{Nd}"))
              .groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.min("row_ord").alias("first_ord")))
    return ranked_top(counts, k, [F.desc("n"), F.asc("first_ord")]).select("rank", "host", "n")


# ── time ─────────────────────────────────────────────────────────

def _valid_times(alerts: DataFrame) -> DataFrame:
    return alerts.select("time").filter(F.col("time").isNotNull())


def hourly_histogram(alerts: DataFrame) -> DataFrame:
    """Alerts by hour of day, marking the peak hour (earliest hour on ties)."""
    times = _valid_times(alerts)
    hours = times.groupBy(F.hour("time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    # At most 24 rows: the peak is chosen over the whole histogram in one task.
    peak = F.row_number().over(Window.orderBy(F.desc("n"), F.asc("hour"))) == 1
    total = constant(times.agg(F.count(F.lit(1)).alias("total")))
    return (hours.filter(total >= 2)
            .select(F.col("hour").cast("int"), "n", peak.alias("is_peak")))


def activity_span(alerts: DataFrame) -> DataFrame:
    """First and last alert time, span, alert rate and a duration band."""
    stats = _valid_times(alerts).agg(F.count(F.lit(1)).alias("n"),
                                     F.min("time").alias("first_time"),
                                     F.max("time").alias("last_time"))
    secs = seconds_between("first_time", "last_time")
    hours = secs / 3600.0
    band = (F.when(hours > 24, F.lit("over_24h")).when(hours > 6, F.lit("over_6h"))
            .when(hours > 1, F.lit("over_1h")).otherwise(F.lit("under_1h")))
    return (stats.filter("n >= 2")
            .select("n", "first_time", "last_time",
                    py_round(hours, 1).alias("span_hours"),
                    py_round(secs / 60.0, 0).alias("span_minutes"),
                    py_round(F.col("n") / F.greatest(hours, F.lit(0.1)), 1).alias("rate_per_hour"),
                    band.alias("band")))


def gap_summary(times: DataFrame, bucket: str = "hour") -> DataFrame:
    """Number, sum, minimum (in microseconds) and bursts (under a second) of the gaps between consecutive times.

    Gaps are taken within calendar buckets; each is then a single row with its
    first and last time, and the gaps between these rows are added. The result
    is the same for any length of bucket, and no order over all rows is needed.
    """
    def gap(earlier, later):
        return F.timestamp_diff("MICROSECOND", earlier, later)

    def summed(gaps: str) -> list:
        return [F.min(gaps).alias("least"), F.count_if(F.col(gaps) < 1_000_000).alias("short")]

    in_bucket = Window.partitionBy("bucket").orderBy("time")
    inner = (times.select("time", F.date_trunc(bucket, "time").alias("bucket"))
             .withColumn("gap", gap(F.lag("time").over(in_bucket), F.col("time"))).groupBy("bucket")
             .agg(F.count(F.lit(1)).alias("n"), F.min("time").alias("first"), F.max("time").alias("last"), *summed("gap")))
    # One row per bucket of the range that the times span, ordered in one task.
    joined = inner.withColumn("edge", gap(F.lag("last").over(Window.orderBy("bucket")), F.col("first")))
    return joined.agg((F.sum("n") - 1).alias("n_gaps"), gap(F.min("first"), F.max("last")).alias("sum_us"),
                      F.least(F.min("least"), F.min("edge")).alias("min_us"),
                      (F.sum("short") + F.count_if(F.col("edge") < 1_000_000)).alias("bursts"))


def interarrival_profile(alerts: DataFrame) -> DataFrame:
    """Gaps between consecutive alerts across all sources, bursts and automation level."""
    g = gap_summary(_valid_times(alerts))
    mean = F.col("sum_us").cast("double") / F.col("n_gaps") / 1e6
    automation = (F.when((mean < 1) & (F.col("bursts") > (F.col("n_gaps") + 1) / 2.0), F.lit("high"))
                  .when(mean < 60, F.lit("semi")).otherwise(F.lit("manual")))
    return (g.filter("n_gaps >= 1")
            .select("n_gaps", py_round(mean, 2).alias("mean_gap_s"),
                    py_round(F.col("min_us") / 1e6, 2).alias("min_gap_s"),
                    "bursts", automation.alias("automation")))


# ── ports and status codes ───────────────────────────────────────

def source_port_profile(alerts: DataFrame) -> DataFrame:
    """Source-port diversity, top ports, concentration and high-port share."""
    ports = (alerts.filter(F.col("src_port").isNotNull())
             .groupBy("src_port").agg(F.count(F.lit(1)).alias("n")))
    # Ports are bounded (65,536 values), so this second aggregation is small.
    top = F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("neg"), F.col("src_port"))))
    agg = ports.agg(F.count(F.lit(1)).alias("distinct_ports"),
                    F.sum("n").alias("rows"),
                    F.sum(F.when(F.col("src_port") > 1024, F.col("n")).otherwise(0)).alias("high"),
                    F.slice(top, 1, 3).alias("top"))
    port_at = lambda i: F.get(F.col("top"), i)["src_port"].cast("int")
    return (agg.filter("distinct_ports > 0")
            .select("distinct_ports", port_at(0).alias("top1"), port_at(1).alias("top2"),
                    port_at(2).alias("top3"),
                    py_round(-F.get(F.col("top"), 0)["neg"] / F.col("rows"), 3).alias("top_share"),
                    py_round(F.col("high") / F.col("rows"), 3).alias("high_share")))


def status_profile(alerts: DataFrame) -> DataFrame:
    """Status-code distribution with the not-found and forbidden shares."""
    codes = (alerts.filter(F.col("status_code").isNotNull())
             .groupBy("status_code").agg(F.count(F.lit(1)).alias("n")))
    shares = codes.agg(
        py_round(F.sum(F.when(F.col("status_code").contains("404"), F.col("n")).otherwise(0))
                 / F.sum("n"), 3).alias("share_404"),
        py_round(F.sum(F.when(F.col("status_code").contains("403"), F.col("n")).otherwise(0))
                 / F.sum("n"), 3).alias("share_403"))
    return with_constants(codes, shares).select("status_code", "n", "share_404", "share_403")


def scanner_traits(alerts: DataFrame) -> DataFrame:
    """Scanner traits inferred from the port and status profiles."""
    ports = source_port_profile(alerts)
    status = status_profile(alerts).select("share_404", "share_403").limit(1)
    port_traits = ports.select(F.explode(F.array_compact(F.array(
        F.when(F.col("high_share") > 0.7, F.lit("port_scan")),
        F.when(F.col("distinct_ports") > 50, F.lit("port_diversity")),
        F.when(F.col("top_share") > 0.9, F.lit("single_port"))))).alias("trait"))
    status_traits = status.select(F.explode(F.array_compact(F.array(
        F.when(F.col("share_404") > 0.5, F.lit("dir_guessing")),
        F.when(F.col("share_403") > 0.3, F.lit("perm_probing"))))).alias("trait"))
    return port_traits.unionByName(status_traits)


# ── payload keywords ─────────────────────────────────────────────

def occurrences(text, word):
    """Non-overlapping occurrences of a literal word, counted left to right.

    Removing every occurrence shortens the text by the word's length each
    time, so the count needs no regular expression.
    """
    word = F.lit(word) if isinstance(word, str) else word
    removed = F.length(F.replace(text, word))
    return ((F.length(text) - removed) / F.length(word)).cast("bigint")


def payload_keywords(alerts: DataFrame, k: int = 10) -> DataFrame:
    """Hits of each SQL, XSS, traversal and web-shell keyword in description + URL.

    One scan computes every keyword count as its own sum (partial sums are
    combined map-side, so the shuffle carries one row per task); a cheap
    containment test skips the count for texts without the keyword. The
    one-row result is unpivoted to one row per keyword and cut to the top
    k per family.
    """
    text = F.lower(F.concat(F.col("description"), F.col("url")))
    aggs, meta = [], []
    for family, words in rules.PAYLOAD_KEYWORDS:
        for pos, word in enumerate(words):
            name = f"k{len(meta)}"
            low = word.lower()
            hits = F.when(F.col("text").contains(low), occurrences(F.col("text"), low))
            aggs.append(F.coalesce(F.sum(hits), F.lit(0)).cast("bigint").alias(name))
            meta.append((name, family, pos, word))
    wide = alerts.select(text.alias("text")).filter(F.col("text").isNotNull()).agg(*aggs)
    rows = F.inline(F.array(*[
        F.struct(F.lit(fam).alias("family"), F.lit(pos).alias("pos"),
                 F.lit(word).alias("keyword"), F.col(name).alias("hits"))
        for name, fam, pos, word in meta]))
    long = wide.select(rows).filter(F.col("hits") > 0)
    # At most 56 rows: ranking them within each family is a tiny window.
    w = Window.partitionBy("family").orderBy(F.desc("hits"), F.asc("pos"))
    return (long.withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= k)
            .select("family", "rank", "keyword", "hits"))


def tool_indicators(keywords: DataFrame) -> DataFrame:
    """One indicator per keyword family with hits: 'tool' for broad SQL hits, else 'probe'."""
    return (keywords.groupBy("family").agg(F.count(F.lit(1)).alias("n_keywords"))
            .select("family", "n_keywords",
                    F.when((F.col("family") == "SQL") & (F.col("n_keywords") > 3), F.lit("tool"))
                    .otherwise(F.lit("probe")).alias("kind")))


# ── attack chains of the top sources ─────────────────────────────

def profile_stage_flags(threat_col="threat_type"):
    """Which profile stage words a threat name holds, one boolean per stage."""
    low = F.lower(F.col(threat_col))
    return [contains_any(low, words) for _, words in rules.PROFILE_CHAIN_STAGES]


def attack_chains(alerts: DataFrame, k: int = 10, first_threats: int = 50) -> DataFrame:
    """For the top k sources: ordered stages from their first threats, span and targets.

    A threat takes the first stage it matches that the source has not yet
    reached, in alert order. The sources are found first, from counts alone;
    distinct URLs and threats are counted for them only. Only each source's
    first fifty threats are read, cut by a per-source window limit before any
    list is built. Sources that reached the most stages come first.
    """
    counts = (alerts.filter(F.col("src_ip").isNotNull()).groupBy("src_ip")
              .agg(F.count(F.lit(1)).alias("n"), F.min("row_ord").alias("first_ord")))
    heaviest = computed_once(ranked_top(counts, k, [F.desc("n"), F.asc("first_ord")], "source_rank"))
    top = (alerts.join(F.broadcast(heaviest.select("src_ip", "source_rank")), "src_ip").groupBy("src_ip", "source_rank")
           .agg(F.count("threat_type").alias("total_attacks"),
                F.count_distinct("threat_type").alias("unique_threat_types"),
                F.count_distinct("url").alias("target_diversity"),
                F.count("time").alias("n_times"),
                F.min("time").alias("first_time"), F.max("time").alias("last_time")))
    typed = (alerts.filter(F.col("threat_type").isNotNull())
             .select("src_ip", "row_ord", "threat_type")
             .join(F.broadcast(heaviest.select("src_ip")), "src_ip", "left_semi"))
    w = Window.partitionBy("src_ip").orderBy("row_ord")
    firsts = (typed.withColumn("i", F.row_number().over(w)).filter(F.col("i") <= first_threats)
              .select("src_ip", "i", "threat_type", *[f.alias(f"s{j}") for j, f in
                                                      enumerate(profile_stage_flags())]))
    seq = (firsts.groupBy("src_ip")
           .agg(F.array_sort(F.collect_list(F.struct("i", "threat_type",
                                                     *[f"s{j}" for j in range(4)]))).alias("seq")))
    names = F.array(*[F.lit(n) for n, _ in rules.PROFILE_CHAIN_STAGES])

    def step(acc, x):
        seen = acc["seen"]
        pick = (F.when(x["s0"] & ~F.array_contains(seen, 0), F.lit(0))
                .when(x["s1"] & ~F.array_contains(seen, 1), F.lit(1))
                .when(x["s2"] & ~F.array_contains(seen, 2), F.lit(2))
                .when(x["s3"] & ~F.array_contains(seen, 3), F.lit(3)))
        return F.struct(F.when(pick.isNull(), seen)
                        .otherwise(F.concat(seen, F.array(pick))).alias("seen"))

    folded = F.aggregate("seq", F.struct(F.array().cast("array<int>").alias("seen")), step)
    stages = F.transform(folded["seen"], lambda s: F.element_at(names, s + 1))
    chains = seq.select("src_ip", stages.alias("attack_stages"),
                        F.transform(F.slice("seq", 1, 10), lambda s: s["threat_type"])
                        .alias("threat_sequence"))
    duration = F.when(F.col("n_times") >= 2, seconds_between("first_time", "last_time"))
    return (top.join(chains, "src_ip", "left")
            .select("source_rank", "src_ip", "total_attacks", "unique_threat_types",
                    F.coalesce("attack_stages", F.array().cast("array<string>")).alias("attack_stages"),
                    F.coalesce("threat_sequence", F.array().cast("array<string>")).alias("threat_sequence"),
                    F.when(F.col("n_times") >= 2, F.col("first_time")).alias("first_time"),
                    F.when(F.col("n_times") >= 2, F.col("last_time")).alias("last_time"),
                    duration.alias("duration_seconds"), "target_diversity")
            .withColumn("n_stages", F.size("attack_stages")).orderBy(F.desc("n_stages"), "source_rank"))


# ── defense posture ──────────────────────────────────────────────

def defense_posture(alerts: DataFrame) -> DataFrame:
    """Allowlist-hit rate, block rate and high-severity share over all alerts."""
    hw = strip("hit_whitelist")
    hit = hw.isNotNull() & (hw != "") & ~hw.isin(rules.WHITELIST_MISS_VALUES)
    blocked = contains_any(F.lower(F.col("attack_result")), rules.BLOCK_WORDS)
    high = contains_any(F.col("severity"), rules.POSTURE_HIGH_SEVERITY)
    agg = alerts.agg(F.count(F.lit(1)).alias("n"),
                     F.count_if(F.coalesce(hit, F.lit(False))).alias("hits"),
                     F.count_if(F.coalesce(blocked, F.lit(False))).alias("blocked"),
                     F.count_if(F.coalesce(high, F.lit(False))).alias("high"))
    rate = lambda c: py_round(F.col(c) / F.col("n"), 4)
    return agg.select("n", rate("hits").alias("whitelist_rate"), rate("blocked").alias("block_rate"),
                      rate("high").alias("high_share"))


def severity_distribution(alerts: DataFrame) -> DataFrame:
    """Alerts per severity value, null counted as unknown."""
    return (alerts.groupBy(F.coalesce(F.col("severity"), F.lit(rules.UNKNOWN)).alias("severity"))
            .agg(F.count(F.lit(1)).alias("n")))
