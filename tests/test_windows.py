"""Daily time windows, row-budget segments and export file dialects."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bastion.sources import alerts


def test_previous_day_window_is_half_open():
    start, end = alerts.day_window(dt.datetime(2026, 7, 7, 8, 30))
    assert (start, end) == (dt.datetime(2026, 7, 6), dt.datetime(2026, 7, 7))


def test_window_scan_keeps_only_the_range(spark):
    times = [dt.datetime(2026, 7, 5, 23, 59, 59), dt.datetime(2026, 7, 6), dt.datetime(2026, 7, 6, 23, 59),
             dt.datetime(2026, 7, 7), None]
    df = spark.createDataFrame([(t,) for t in times], "time timestamp_ntz")
    start, end = alerts.day_window(dt.datetime(2026, 7, 7, 8, 30))
    assert alerts.window_scan(df, start, end).count() == 2


def even_alerts(spark, n, start, hours):
    step = hours * 3600 / n
    return spark.range(n).select(
        (F.lit(start).cast("timestamp_ntz")
         + F.make_dt_interval(secs=F.col("id") * F.lit(step))).alias("time"))


def test_segments_cover_every_row_once_within_the_budget(spark):
    start = dt.datetime(2026, 3, 1)
    end = start + dt.timedelta(hours=168)
    df = even_alerts(spark, 25_737, start, 168)
    segs = alerts.row_budget_segments(df, start, end, limit=10_000).orderBy("segment_no").collect()
    assert len(segs) == 3
    assert all(s.n <= 10_000 for s in segs)
    assert segs[0].n >= 9_800 and segs[1].n >= 9_800
    assert sum(s.n for s in segs) == 25_737
    assert segs[0].seg_start == start and segs[-1].seg_end == end
    assert all(a.seg_end == b.seg_start for a, b in zip(segs, segs[1:]))
    tagged = alerts.segment_rows(df, spark.createDataFrame(segs))
    assert tagged.count() == 25_737
    assert tagged.select("time").distinct().count() == df.select("time").distinct().count()


def test_empty_range_is_one_empty_segment(spark):
    start = dt.datetime(2026, 3, 1)
    df = even_alerts(spark, 10, dt.datetime(2026, 4, 1), 1)
    segs = alerts.row_budget_segments(df, start, start + dt.timedelta(days=1)).collect()
    assert [(s.segment_no, s.n) for s in segs] == [(1, 0)]


def test_file_name_sets_the_dialect(spark):
    names = ["SIP-report-KsearchLog-2026030508.xlsx", "SIP-report-KsearchLog-20260305083000.xlsx",
             "sensor/AF-report-20260305083000.xlsx", "other.xlsx", "SIP-report-KsearchLog-123.xlsx"]
    df = spark.createDataFrame([(n,) for n in names], "source_file string")
    got = [r.d for r in df.select(alerts.dialect_of().alias("d")).collect()]
    assert got == ["SIP", "SIP", "AF", "AF", "AF"]
