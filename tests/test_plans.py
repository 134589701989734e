"""Physical plans of the main read-only queries stay on the JVM and avoid pairwise joins.

No Python evaluation node may appear (the parsers are column expressions),
and no cartesian or nested-loop join (constants enter as literals, ranges as
equi-joins).
"""

from __future__ import annotations

import pytest

from bastion.operators import exclusions
from bastion.plans import jobs

QUERIES = ["exclude_sources", "exclusion_audit", "top_sources", "top_threats", "outcome_distribution",
           "successful_sources", "target_paths", "endpoint_patterns", "hourly_histogram",
           "activity_span", "interarrival_profile", "source_port_profile", "status_profile",
           "payload_keywords", "attack_chains", "http_requests", "encoded_payloads",
           "packet_evidence", "evidence_cards", "score_sources", "blocklist", "history_score",
           "observation_history", "score_history", "daily_backfill", "redact_table",
           "actor_profiles", "sanitized_overview", "select_targets", "merge_verdicts"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInArrow", "MapInPandas",
             "FlatMapGroupsInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_and_no_pairwise_join(spark, small_dir, name):
    df = getattr(jobs, name)(spark, small_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    found = [node for node in FORBIDDEN if node in plan]
    assert not found, f"{name}: {found}"


@pytest.mark.parametrize("name", ["packet_evidence", "evidence_cards", "attack_chains",
                                  "diversity_score"])
def test_per_source_samples_are_cut_before_the_shuffle(spark, small_dir, name):
    """A source with a huge number of distinct values reaches the shuffle as k rows per task."""
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_long_exclusion_lists_take_the_shuffle_path_with_the_same_result(spark, odd_dir, monkeypatch):
    from bastion.operators import exclusions

    def kept_rows():
        return sorted(tuple(r) for r in jobs.exclude_sources(spark, odd_dir).collect())

    broadcast = kept_rows()
    # Without Spark's own size-based broadcast, only the counted bound decides.
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.exclude_sources(spark, odd_dir)._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan
        monkeypatch.setattr(exclusions, "BROADCAST_MAX_ENTRIES", 0)
        plan = jobs.exclude_sources(spark, odd_dir)._jdf.queryExecution().sparkPlan().toString()
        assert "SortMergeJoin" in plan
        assert kept_rows() == broadcast
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)


@pytest.mark.parametrize("name", ["score_sources", "blocklist", "recommendation_reasons"])
def test_alerts_of_scored_sources_are_not_shuffled_by_source(spark, small_dir, name):
    """The busiest source's packets would all reach one task."""
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    chosen = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert chosen and all("BroadcastHashJoin" in line for line in chosen)


@pytest.mark.parametrize("name, most", [("packet_evidence", 1), ("evidence_cards", 2), ("score_sources", 1), ("daily_backfill", 1)])
def test_alerts_are_read_once_for_each_kind_of_evidence(spark, small_dir, name, most):
    """Branches over the same counted rows share one shuffle, so packets are parsed once."""
    df = getattr(jobs, name)(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "alert_log" in line]
    assert 0 < len(scans) <= most, plan
