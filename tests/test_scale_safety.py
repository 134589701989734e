"""Results that must not depend on size: global order, long texts, tiers, history. All texts are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bastion.functions.ordering import consecutive_gaps, global_index
from bastion.operators import history, trends
from bastion.plans import jobs


def test_every_row_is_numbered_once_when_boundaries_are_guessed(spark):
    spark.conf.set("spark.sql.execution.rangeExchange.sampleSizePerPartition", "1")
    try:
        rows = spark.range(0, 5000, numPartitions=7).select(F.xxhash64("id").alias("k"), F.col("id").alias("extra"))
        found = [r["idx"] for r in global_index(rows, [F.col("k")]).orderBy("k").collect()]
        times = rows.select(F.timestamp_micros("extra").alias("t"), "k")
        gaps = [r["gap_us"] for r in consecutive_gaps(times, "t", "k").collect()]
    finally:
        spark.conf.unset("spark.sql.execution.rangeExchange.sampleSizePerPartition")
    assert found == list(range(1, 5001))
    assert gaps == [1] * 4999


def test_tiers_add_up_to_the_blocklist(spark, data_root):
    folder = f"{data_root}/sf0.01"
    tiers = {r["recommendation"]: r["n_in_tier"] for r in jobs.tier_summary(spark, folder).collect()}
    assert sum(tiers.values()) == jobs.blocklist(spark, folder).count()


def test_a_run_without_rows_changes_no_history(spark):
    past = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "execution_id string, n int")
    new = spark.createDataFrame([("a", 9)], "execution_id string, n int")
    assert sorted(r["n"] for r in history.replace_run(past, new, "a").collect()) == [2, 3, 9]
    assert sorted(r["n"] for r in history.replace_run(past, new.limit(0), "a").collect()) == [1, 2, 3]


def test_redelivered_alerts_count_once(spark):
    rows = [(1, "f1", "x", "q"), (2, "f1", "x", "q"), (3, "f2", "x", "q"), (4, "f2", "x", None), (5, "f3", "x", "q")]
    alerts = spark.createDataFrame(rows, "row_ord long, source_file string, src_ip string, url string") \
        .withColumn("time", F.lit(dt.datetime(2026, 3, 1))).withColumn("ingest_time", F.current_timestamp())
    found = sorted((r["row_ord"], r["deliveries"]) for r in trends.drop_redelivered(alerts).collect())
    assert found == [(1, 3), (2, 1), (4, 1)]


def test_backtest_looks_a_week_ahead_without_sending_sightings_to_every_task(spark):
    runs = spark.createDataFrame([(f"r{d}", dt.datetime(2026, 3, d, 8)) for d in (1, 2, 8, 9, 20)], "execution_id string, execution_time timestamp_ntz")
    scores = spark.createDataFrame([("r1", "a", " x "), ("r1", "b", "x"), ("r1", "c", None), ("r2", "a", "x"), ("r2", "a", "x"), ("r20", "a", "x")],
                                   "execution_id string, source_ip string, recommendation string")
    # "a" is seen 7 days after its first run and 6 after its second, "b" on the run's own day and 8 days later.
    seen = spark.createDataFrame([("r8", "a"), ("r8", "a"), ("r1", "b"), ("r9", "b"), ("r2", None), ("gone", "c")], "execution_id string, source_ip string")
    found = trends.recommendation_backtest(scores, seen, runs)
    assert sorted(map(tuple, found.collect())) == [("", 1, 0, 0.0), ("x", 4, 3, 0.75)]
    assert "BroadcastHashJoin [source_ip" not in found._jdf.queryExecution().executedPlan().toString()


def test_trends_follow_their_laws(spark, odd_dir):
    alerts = spark.read.parquet(f"{odd_dir}/alert_log.parquet")
    counted = alerts.filter("src_ip is not null and time is not null")
    trend = jobs.source_day_trend(spark, odd_dir)
    assert trend.agg(F.sum("n")).first()[0] == counted.count()
    assert jobs.drop_redelivered(spark, odd_dir).agg(F.sum("deliveries")).first()[0] == alerts.count()
    assert jobs.run_coverage(spark, odd_dir).agg(F.sum("alerts")).first()[0] == alerts.filter("time is not null").count()
    effect = jobs.block_effect(spark, odd_dir)
    assert effect.count() == jobs.blacklist_scan(spark, odd_dir).count()
    both = effect.filter("blocked_at is not null").agg(F.sum(F.col("alerts_before") + F.col("alerts_after"))).first()[0]
    blocked = effect.filter("blocked_at is not null").select(F.col("ip").alias("src_ip"))
    assert both == counted.join(blocked, "src_ip", "left_semi").count()
