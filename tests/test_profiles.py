"""Profiles and overviews against plain Python, on made-up alerts and on the stored odd rows."""

from __future__ import annotations

import datetime as dt
import json
import random
import re
from collections import Counter

from pyspark.sql import functions as F
from bastion.operators import profile, redaction, trends
from bastion.plans import daily_run, jobs
from bastion.sources import alerts as alert_sources
from bastion.sources.tables import Tables


def test_gaps_do_not_depend_on_the_bucket(spark):
    draw = random.Random(1)
    start = dt.datetime(2026, 3, 1)
    times = sorted(start + dt.timedelta(microseconds=draw.choice([1, 10**6, 10**9, 10**11]) * draw.randint(0, 50)) for _ in range(400))
    gaps = [(b - a) // dt.timedelta(microseconds=1) for a, b in zip(times, times[1:])]
    rows = spark.createDataFrame([(t,) for t in times], "time timestamp_ntz")
    for bucket in ("minute", "hour", "month"):
        found = profile.gap_summary(rows, bucket).first()
        assert tuple(found) == (len(gaps), sum(gaps), min(gaps), sum(g < 10**6 for g in gaps))
    assert profile.interarrival_profile(rows.limit(1)).count() == profile.interarrival_profile(rows.limit(0)).count() == 0


def test_overview_counts_everything_and_names_nobody(spark, odd_dir):
    alerts = Tables(spark, odd_dir).alert_log.select("src_ip", "threat_type", "time", "url").collect()
    row = jobs.sanitized_overview(spark, odd_dir).first()
    assert row["total_records"] == len(alerts)
    assert row["total_unique_ips"] == len({a["src_ip"] for a in alerts} - {None})
    assert row["total_threat_types"] == len({a["threat_type"] for a in alerts} - {None})
    assert sum(row["severity_distribution"]) == sum(a["threat_type"] is not None for a in alerts)
    assert {h["hour"]: h["n"] for h in row["time_distribution"]} == Counter(a["time"].hour for a in alerts if a["time"])
    text = json.dumps(row.asDict(recursive=True), ensure_ascii=False, default=str)
    assert not re.search(r"\d+\.\d+\.\d+\.\d+|https?://", text)
    assert row["top_actors"] and not any(a["src_ip"] in text for a in alerts if a["src_ip"])


def test_alerts_microseconds_apart_are_not_redeliveries(spark):
    rows = [(1, "f", dt.datetime(2026, 3, 2), "a", dt.datetime(2026, 3, 1, 5, 0, 0, 8)), (2, "g", dt.datetime(2026, 3, 3), "a", dt.datetime(2026, 3, 1, 5)),
            (3, "g", dt.datetime(2026, 3, 3), "a", dt.datetime(2026, 3, 1, 5, 0, 0, 8))]
    alerts = spark.createDataFrame(rows, "row_ord long, source_file string, ingest_time timestamp_ntz, src_ip string, time timestamp_ntz")
    assert sorted((r["row_ord"], r["deliveries"]) for r in trends.drop_redelivered(alerts).collect()) == [(1, 2), (2, 1)]


def test_a_clock_in_another_zone_picks_the_local_day():
    late = dt.datetime(2026, 3, 7, 23, 0, tzinfo=dt.timezone.utc)  # 07:00 on 8 March where the alerts are
    assert alert_sources.day_window(late) == (dt.datetime(2026, 3, 7), dt.datetime(2026, 3, 8))
    assert alert_sources.day_window(late, zone="UTC") == (dt.datetime(2026, 3, 6), dt.datetime(2026, 3, 7))


def test_secret_map_values_of_any_type_are_masked(spark):
    df = spark.sql("select map('password', 1234, 'port', 80, 'none', null) as m, map('token', named_struct('a', 'x')) as n")
    row = redaction.redact_nested(df).first()
    assert row["m"] == {"password": "[REDACTED]", "port": "80", "none": None} and row["n"] == {"token": "[REDACTED]"}


def test_recording_a_run_writes_its_rows_only(spark, tmp_path):
    schema = "execution_id string, source_ip string, n int"
    table = spark.createDataFrame([("r1", "a", 1), ("r2", "b", 2)], schema)
    new = spark.createDataFrame([("r2", "c", 3, "x")], schema + ", details string")
    path = str(tmp_path / "scores")
    for _ in range(2):
        out = daily_run.record_rows(table, new, "r2", path)
        assert sorted(tuple(r) for r in out.select("execution_id", "source_ip", "n", "details").collect()) == [("r1", "a", 1, None), ("r2", "c", 3, "x")]
    assert [p.name for p in (tmp_path / "scores").glob("execution_id=*")] == ["execution_id=r2"]
    unchanged = daily_run.record_rows(table, new.limit(0), "r3", str(tmp_path / "empty"))
    assert unchanged.filter(F.col("details").isNull()).count() == 2
