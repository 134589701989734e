"""Scores of small hand-built alert sets, worked out by hand from the rules."""

from __future__ import annotations

import datetime as dt

import pytest

from bastion.operators import scoring

SCHEMA = ("row_ord bigint, time timestamp_ntz, src_ip string, threat_type string, "
          "severity string, url string, description string, packet string")

HIGH_RISK_ROWS = [
    (10, 0, "SQL注入", "/login?id=1 union select password"),
    (10, 30, "代码执行", "/cgi-bin/../../../bin/sh"),
    (11, 0, "SQL注入", "/index.php?id=1 sleep(5)"),
    (11, 30, "WebShell上传", "/upload/shell.jsp"),
    (12, 0, "SQL注入", "/admin/config.php"),
    (12, 30, "目录遍历", "/../../etc/passwd"),
]


def high_risk(spark, n=6):
    rows = [(i + 1, dt.datetime(2026, 6, 1, h, m), "203.0.113.10", threat, "高危", url,
             "one shared description", None)
            for i, (h, m, threat, url) in enumerate(HIGH_RISK_ROWS[:n])]
    return spark.createDataFrame(rows, SCHEMA)


def scanner(spark):
    rows = [(i + 1, dt.datetime(2026, 6, 1, 10 + i, 0), "198.51.100.23", "扫描", "低危", url,
             "scan", None) for i, url in enumerate(["/", "/index", "/health"])]
    return spark.createDataFrame(rows, SCHEMA)


def scored_row(df):
    rows = scoring.score_sources(df).collect()
    assert len(rows) == 1
    return rows[0]


def test_high_risk_source_scores_86(spark):
    r = scored_row(high_risk(spark))
    assert (r.volume, r.diversity, r.severity, r.persistence, r.chain, r.payload) == (
        25.0, 15.0, 25.0, 6.0, 5.0, 10)
    assert r.base_score == 86.0
    assert r.final_score == r.base_score
    assert r.history_score == 0


def test_first_three_rows_score_79(spark):
    r = scored_row(high_risk(spark, 3))
    assert r.persistence == 1.5  # exactly one hour apart: not more than one hour
    assert r.chain == 2.5
    assert r.base_score == 79.0


def test_scanner_scores_48_5_and_is_not_recommended(spark):
    scored = scoring.score_sources(scanner(spark))
    r = scored.collect()[0]
    assert (r.volume, r.diversity, r.severity, r.persistence, r.chain, r.payload) == (
        25.0, 15.0, 0.0, 6.0, 2.5, 0)
    assert r.base_score == 48.5
    assert scoring.blocklist(scored).count() == 0


def test_history_alone_never_recommends(spark):
    hist = spark.createDataFrame(
        [("198.51.100.23", 15, ["seen before"], 9, 2)],
        "source_ip string, history_score int, history_reasons array<string>, "
        "historical_occurrences bigint, times_recommended bigint")
    scored = scoring.score_sources(scanner(spark), history=hist)
    r = scored.collect()[0]
    assert r.final_score == 63.5
    assert scoring.blocklist(scored).count() == 0


def test_history_adds_at_most_up_to_100(spark):
    hist = spark.createDataFrame(
        [("203.0.113.10", 15, ["seen before"], 9, 2)],
        "source_ip string, history_score int, history_reasons array<string>, "
        "historical_occurrences bigint, times_recommended bigint")
    r = scoring.score_sources(high_risk(spark), history=hist).collect()[0]
    assert r.final_score == 100.0
    assert len(r.reasons) <= 4


def test_fewer_than_three_alerts_are_not_scored(spark):
    assert scoring.score_sources(high_risk(spark, 2)).count() == 0


@pytest.mark.parametrize("n", [3, 6])
def test_scores_do_not_depend_on_partitioning(spark, n):
    df = high_risk(spark, n).unionByName(scanner(spark))
    one = sorted(scoring.score_sources(df.coalesce(1)).select("src_ip", "base_score").collect())
    many = sorted(scoring.score_sources(df.repartition(7)).select("src_ip", "base_score").collect())
    assert one == many
