"""As-of history of a source: only runs before the current run's cutoff count."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bastion.operators import history

IP = "203.0.113.10"
OBS = "execution_id string, source_ip string, attack_count bigint, created_at timestamp_ntz"
SCORES = ("score_id bigint, execution_id string, source_ip string, total_score double, "
          "final_score double, recommendation string, is_recommended boolean, "
          "created_at timestamp_ntz")
EXECS = "execution_id string, execution_time timestamp_ntz"


def day(d, h=10):
    return dt.datetime(2026, 1, d, h, 0)


def obs(spark, rows):
    return spark.createDataFrame([(r, IP, n, t) for r, n, t in rows], OBS)


def scores(spark, rows):
    return spark.createDataFrame(
        [(i, r, IP, s, s, tier, rec, t) for i, (r, s, tier, rec, t) in enumerate(rows, start=1)],
        SCORES)


def summary_for(spark, o, s, run):
    rows = history.history_summary(o, s, run).collect()
    return rows[0] if rows else None


def run_of(o, s, executions, run_id):
    return (history.run_cutoffs(o, s, executions).filter(F.col("execution_id") == run_id)
            .select("execution_id", F.col("cutoff").alias("as_of")))


def test_two_observations_and_one_recommended_score(spark):
    o = obs(spark, [("r1", 5, day(1)), ("r2", 6, day(2))])
    s = scores(spark, [("r2", 72.0, "建议封禁", True, day(2))])
    r = summary_for(spark, o, s, history.new_run(spark, "r3", day(3)))
    assert (r.occurrences, r.best_score, r.times_recommended) == (2, 72.0, 1)


def test_current_and_later_runs_are_not_history(spark):
    o = obs(spark, [("r1", 7, day(1)), ("r2", 11, day(2)), ("r3", 13, day(3))])
    s = scores(spark, [("r1", 48.0, "建议封禁", True, day(1)), ("r2", 88.0, "立即封禁", True, day(2)),
                       ("r3", 99.0, "立即封禁", True, day(3))])
    ex = spark.createDataFrame([("r1", day(1)), ("r2", day(2)), ("r3", day(3))], EXECS)
    r = summary_for(spark, o, s, run_of(o, s, ex, "r2"))
    assert (r.prior_runs, r.total_attacks, r.best_score) == (1, 7, 48.0)


def test_cutoff_falls_back_to_the_run_scores(spark):
    o = obs(spark, [("r1", 7, day(1)), ("r3", 9, day(3))])
    s = scores(spark, [("r1", 42.0, "持续监控", False, day(1)), ("r2", 60.0, "建议封禁", True, day(2)),
                       ("r3", 99.0, "立即封禁", True, day(3))])
    ex = spark.createDataFrame([("r1", day(1)), ("r2", day(2, 12)), ("r3", day(3))], EXECS)
    r = summary_for(spark, o, s, run_of(o, s, ex, "r2"))
    assert r.best_score == 42.0


def test_cutoff_falls_back_to_the_run_time(spark):
    o = spark.createDataFrame([("r1", IP, 7, day(1)), ("r2", IP, 8, None)], OBS)
    s = spark.createDataFrame([(1, "r1", IP, 40.0, 40.0, "持续监控", False, day(1)),
                               (2, "r2", IP, 90.0, 90.0, "立即封禁", True, None)], SCORES)
    ex = spark.createDataFrame([("r1", day(1)), ("r2", day(2))], EXECS)
    r = summary_for(spark, o, s, run_of(o, s, ex, "r2"))
    assert r.best_score == 40.0


def test_tier_alone_implies_a_recommendation(spark):
    o = obs(spark, [("r1", 5, day(1))])
    s = scores(spark, [("r1", 60.0, "建议封禁", None, day(1))])
    r = summary_for(spark, o, s, history.new_run(spark, "r2", day(2)))
    assert r.times_recommended == 1


def test_best_tier_and_latest_tier_differ(spark):
    o = obs(spark, [("r1", 5, day(1)), ("r2", 5, day(2))])
    s = scores(spark, [("r1", 95.0, "立即封禁", True, day(1)), ("r2", 55.0, "持续监控", False, day(2))])
    r = summary_for(spark, o, s, history.new_run(spark, "r3", day(3)))
    assert (r.best_tier, r.latest_tier) == ("立即封禁", "持续监控")


def test_blank_best_tier_stays_empty(spark):
    o = obs(spark, [("r1", 5, day(1)), ("r2", 5, day(2))])
    s = scores(spark, [("r1", 95.0, " ", True, day(1)), ("r2", 55.0, "持续监控", False, day(2))])
    r = summary_for(spark, o, s, history.new_run(spark, "r3", day(3)))
    assert r.best_tier is None and r.best_score == 95.0


def test_seven_day_window(spark):
    o = obs(spark, [("r1", 5, day(1)), ("r8", 5, day(8)), ("r9", 5, day(9))])
    s = scores(spark, [])
    r = summary_for(spark, o, s, history.new_run(spark, "r10", day(10)))
    assert (r.prior_runs, r.recent_runs) == (3, 2)


def test_history_component_is_capped_at_15(spark):
    runs = [(f"r{d}", 10, day(d)) for d in (1, 2, 3, 4, 5, 6, 20, 22, 23)]
    o = obs(spark, runs)
    s = scores(spark, [("r22", 80.0, "立即封禁", True, day(22)), ("r23", 70.0, "立即封禁", True, day(23))])
    summary = history.history_summary(o, s, history.new_run(spark, "r24", day(24)))
    r = history.history_component(summary).collect()[0]
    assert r.history_score == 15
    assert 2 <= len(r.history_reasons) <= 4


def test_unseen_source_has_no_history(spark):
    o = obs(spark, [("r1", 5, day(5))])
    s = scores(spark, [])
    assert summary_for(spark, o, s, history.new_run(spark, "r0", day(1))) is None
