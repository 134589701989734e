"""Recording runs into history tables partitioned by run."""

from __future__ import annotations

import datetime as dt

from bastion.plans import daily_run, jobs
from bastion.sources.tables import Tables

SCHEMA = "execution_id string, source_ip string, attack_count bigint, created_at timestamp_ntz"


def rows(spark, run, ips, n):
    return spark.createDataFrame([(run, ip, n, dt.datetime(2026, 3, 1)) for ip in ips], SCHEMA)


def table(spark, path):
    return sorted(tuple(r) for r in spark.read.parquet(path)
                  .select("execution_id", "source_ip", "attack_count").collect())


def test_recording_twice_equals_once_and_keeps_other_runs(spark, tmp_path):
    path = str(tmp_path / "ip_observations")
    daily_run.write_run_rows(rows(spark, "r1", ["a", "b"], 5), path)
    daily_run.write_run_rows(rows(spark, "r2", ["a"], 7), path)
    once = table(spark, path)
    daily_run.write_run_rows(rows(spark, "r2", ["a"], 7), path)
    assert table(spark, path) == once
    daily_run.write_run_rows(rows(spark, "r2", ["c"], 9), path)
    assert table(spark, path) == [("r1", "a", 5), ("r1", "b", 5), ("r2", "c", 9)]


def test_old_schema_reads_as_the_current_schema(spark, tmp_path):
    from bastion.operators import history
    from bastion.plans.jobs import CURRENT_HISTORY_SCHEMAS

    old = spark.createDataFrame([("r1", "a", 5)], "execution_id string, source_ip string, attack_count int")
    path = str(tmp_path / "old_scores")
    old.write.parquet(path)
    schema = CURRENT_HISTORY_SCHEMAS["ip_scores"]
    current = history.conform(spark.read.parquet(path), schema, {"historical_occurrences": 0})
    assert [(f.name, f.dataType) for f in current.schema] == [(f.name, f.dataType) for f in schema]
    r = current.collect()[0]
    assert (r.execution_id, r.source_ip, r.attack_count, r.historical_occurrences, r.final_score) == (
        "r1", "a", 5, 0, None)


def test_a_runs_scores_are_computed_once_for_all_rows_it_records(spark, small_dir):
    _, scored = jobs._run_inputs(Tables(spark, small_dir))
    assert "FileScan" not in scored._jdf.queryExecution().executedPlan().toString()
