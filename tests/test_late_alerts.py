"""Late alerts: the days they touch are scored again, and only those."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bastion.plans.jobs import exclusion_entries
from bastion.sources.tables import Tables
from bastion.streaming import daily

SCORES = ["day", "src_ip", "base_score", "history_score", "final_score", "recommendation", "is_recommended"]


def scores(df):
    return sorted(tuple(r) for r in df.select(*SCORES).collect())


def test_late_alerts_rescore_the_days_from_the_first_they_touch(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    entries = exclusion_entries(t)
    first = dt.date(2026, 3, 12)
    # Alerts of earlier days count as delivered in time, so that some days stay as recorded.
    alerts = t.alert_log.withColumn("ingest_time", F.when(F.to_date("time") < F.lit(first), F.col("time")).otherwise(F.col("ingest_time")))
    in_time, whole = daily.daily_backfill(alerts.filter(~daily.is_late()), entries), daily.daily_backfill(alerts, entries)
    recorded = str(tmp_path / "recorded")
    daily.record_days(in_time, recorded)
    changes = daily.rescore_late_days(alerts, entries, recorded, str(tmp_path / "once")).collect()
    start = min(r["day"] for r in changes)
    assert start >= first and scores(spark.read.parquet(recorded)) == scores(whole)

    before = {(r["day"], r["src_ip"]): r for r in in_time.collect()}
    after = {(r["day"], r["src_ip"]): r for r in whole.filter(F.col("day") >= F.lit(start)).collect()}
    assert {(r["day"], r["src_ip"]) for r in changes} == set(after) and len(changes) == len(after)
    assert any(r["first_count"] < r["final_count"] for r in changes)
    for r in changes:
        key = r["day"], r["src_ip"]
        assert (r["final_score"], r["final_blocked"]) == (after[key]["final_score"], after[key]["is_recommended"])
        assert (key in before) == (r["first_count"] >= 3)
        old = before.get(key)
        assert (r["first_score"], r["first_blocked"]) == ((old["final_score"], old["is_recommended"]) if old else (None, False))

    again = daily.rescore_late_days(alerts, entries, recorded, str(tmp_path / "twice"))
    assert again.filter("first_score != final_score or first_blocked != final_blocked").count() == 0
    assert scores(spark.read.parquet(recorded)) == scores(whole)


def test_nothing_is_rescored_without_late_alerts(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    alerts = t.alert_log.filter(~daily.is_late())
    recorded = str(tmp_path / "recorded")
    daily.record_days(daily.daily_backfill(alerts, exclusion_entries(t)), recorded)
    before = scores(spark.read.parquet(recorded))
    assert daily.rescore_late_days(alerts, exclusion_entries(t), recorded, str(tmp_path / "work")).count() == 0
    assert scores(spark.read.parquet(recorded)) == before
