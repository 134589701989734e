"""Daily runs over many days: the streaming form equals the batch backfill."""

from __future__ import annotations

import datetime as dt
import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from bastion.operators import history, scoring
from bastion.operators.exclusions import exclude_sources
from bastion.plans import daily_run
from bastion.plans.jobs import exclusion_entries
from bastion.session import computed_once
from bastion.sources.alerts import day_window, window_scan
from bastion.sources.tables import Tables
from bastion.streaming import daily

COLUMNS = ["day", "src_ip", "base_score", "history_score", "final_score", "recommendation",
           "is_recommended", "prior_runs", "recent_runs"]


def rows(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


def test_stream_in_batches_equals_backfill_on_closed_days(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    excl = exclusion_entries(t)
    table = pq.read_table(os.path.join(small_dir, "alert_log.parquet"))
    table = table.filter(pc.is_valid(table["time"]))
    cuts = [dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 20),
            dt.datetime(2027, 1, 1)]
    folder = tmp_path / "alerts"
    folder.mkdir()
    for i, (lo, hi) in enumerate(zip(cuts, cuts[1:]), start=1):
        part = table.filter(pc.and_(pc.greater_equal(table["time"], lo), pc.less(table["time"], hi)))
        pq.write_table(part, str(folder / f"alerts-{i}.parquet"))
        time.sleep(1.1)  # the stream takes files in modification order

    streamed = daily.incremental_blocklist(spark, str(folder / "alerts-*.parquet"), excl,
                                           str(tmp_path / "state"), max_files_per_trigger=1)
    last_day = spark.read.parquet(str(folder)).agg(F.max(F.to_date("time"))).first()[0]
    backfill = daily.daily_backfill(spark.read.parquet(str(folder)), excl) \
        .filter(F.col("day") < F.lit(last_day))
    got, want = rows(streamed), rows(backfill)
    assert len(want) > 0
    assert got == want
    snapshots = spark.read.parquet(str(tmp_path / "state" / "state"))
    assert snapshots.select("batch").distinct().count() == 3


def test_restart_scores_nothing_twice(spark, small_dir, tmp_path):
    t = Tables(spark, small_dir)
    excl = exclusion_entries(t)
    path = os.path.join(small_dir, "alert_log.parquet")
    state = str(tmp_path / "state")
    first = rows(daily.incremental_blocklist(spark, path, excl, state))
    again = rows(daily.incremental_blocklist(spark, path, excl, state))
    assert first == again
    days = [r[0] for r in first]
    assert len(set((r[0], r[1]) for r in first)) == len(first) and len(set(days)) > 1


def test_backfill_does_not_depend_on_partitioning(spark, small_dir):
    t = Tables(spark, small_dir)
    excl = exclusion_entries(t)
    one = rows(daily.daily_backfill(t.alert_log.coalesce(1), excl))
    many = rows(daily.daily_backfill(t.alert_log.repartition(7), excl))
    assert one == many


def test_one_file_per_day_and_sensors_that_deliver_apart(spark, small_dir, tmp_path):
    excl = exclusion_entries(Tables(spark, small_dir))
    table = pq.read_table(os.path.join(small_dir, "alert_log.parquet"))
    table = table.filter(pc.is_valid(table["time"]))
    folder = tmp_path / "alerts"
    folder.mkdir()
    halves = [pc.equal(pc.bit_wise_and(table["row_ord"], 1), odd) for odd in (0, 1)]
    for i in range(8):  # four days, each delivered in two files
        lo = dt.datetime(2026, 3, 5 + i // 2)
        day = pc.and_(pc.greater_equal(table["time"], lo), pc.less(table["time"], lo + dt.timedelta(days=1)))
        pq.write_table(table.filter(pc.and_(day, halves[i % 2])), str(folder / f"alerts-{i}.parquet"))
        time.sleep(1.1)  # the stream takes files in modification order
    streamed = daily.incremental_blocklist(spark, str(folder / "alerts-*.parquet"), excl, str(tmp_path / "state"),
                                           max_files_per_trigger=1, lateness_days=1)
    backfill = daily.daily_backfill(spark.read.parquet(str(folder)), excl).filter(F.col("day") < F.lit(dt.date(2026, 3, 7)))
    assert rows(streamed) == rows(backfill)


def test_backfill_equals_one_recorded_run_after_the_other(spark, data_root):
    t = Tables(spark, os.path.join(data_root, "sf0.01"))
    excl = exclusion_entries(t)
    first, days = dt.date(2026, 3, 1), 4
    alerts = t.alert_log.filter(F.to_date("time") < F.lit(first + dt.timedelta(days=days)))
    observed, scores, expected = [], [], []
    for i in range(days):
        run_time = dt.datetime.combine(first + dt.timedelta(days=i + 1), dt.time(8, 30))
        kept = exclude_sources(window_scan(alerts, *day_window(run_time, "previous_day")), excl).filter("src_ip is not null")
        before = spark.createDataFrame(observed, "execution_id string, source_ip string, attack_count long, created_at timestamp_ntz")
        scored_before = spark.createDataFrame(scores, """score_id long, execution_id string, source_ip string, final_score double,
            total_score double, recommendation string, is_recommended boolean, created_at timestamp_ntz""")
        scored = computed_once(daily_run.score_run(kept, before, scored_before, history.new_run(spark, f"run-{i}", run_time)))
        blocked = {r["src_ip"] for r in scoring.blocklist(scored).collect()}
        for r in scored.collect():
            ip = r["src_ip"]
            observed.append((f"run-{i}", ip, r["attack_count"], run_time))
            scores.append((len(scores), f"run-{i}", ip, r["final_score"], r["final_score"], r["recommendation"], ip in blocked, run_time))
            expected.append((first + dt.timedelta(days=i), ip, r["base_score"], r["history_score"], r["final_score"], r["recommendation"], ip in blocked))
    found = [r[:7] for r in rows(daily.daily_backfill(alerts, excl))]
    assert found == sorted(expected) and any(history_points > 0 for _, _, _, history_points, *_ in found)
