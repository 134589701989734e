"""Results of profiling, reporting and model jobs against plain Python, on the stored tables."""

from __future__ import annotations

import hashlib
import json
import re
from collections import Counter

import pytest
from bastion.operators import model, profile
from bastion.plans import jobs
from bastion.sources.tables import Tables

FOLDERS = pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])


def by_count(rows, column):
    """The values of a column, the most frequent first and those seen first before others as frequent."""
    values = [r[column] for r in sorted(rows, key=lambda r: r["row_ord"]) if r[column] is not None]
    return Counter(values).most_common()


@pytest.mark.parametrize("ports, codes, expected", [
    ([50000 + i for i in range(60)], [], {"port_scan", "port_diversity"}),
    ([443] * 10 + [444], ["404"] * 2 + ["200"], {"single_port", "dir_guessing"}),
    ([443, 444], ["HTTP 403", "200", "200"], {"perm_probing"}),
    ([443, 444], ["404", "200"], set()),
    ([], [], set())])
def test_scanner_traits(spark, ports, codes, expected):
    rows = [(i, p, None) for i, p in enumerate(ports)] + [(1000 + i, None, c) for i, c in enumerate(codes)]
    alerts = spark.createDataFrame(rows, "row_ord long, src_port int, status_code string")
    assert sorted(r["trait"] for r in profile.scanner_traits(alerts).collect()) == sorted(expected)


@FOLDERS
def test_daily_report(spark, request, folder):
    folder = request.getfixturevalue(folder)
    chosen = {r["row_no"]: r for r in jobs.select_targets(spark, folder).collect()}
    normal = {r["row_no"]: r for r in jobs.normalize_recommendations(spark, folder).collect()}
    report = jobs.daily_report(spark, folder).collect()
    assert sorted(r["row_no"] for r in report) == sorted(chosen)
    private = re.compile(r"\b(10\.\d+|192\.168|172\.(1[6-9]|2\d|3[01]))\.\d+\.\d+\b")
    for r in report:
        blocked = chosen[r["row_no"]]["blocked_this_run"].strip().lower() in {"1", "true", "yes", "y", "是", "已封禁"}
        skipped = bool((chosen[r["row_no"]]["skip_reason"] or "").strip())
        assert r["kind"] == ("blocked" if blocked else "skipped" if skipped else "candidate")
        assert not any(private.search(v or "") for v in r if isinstance(v, str))
        assert r["final_score"] == normal[r["row_no"]]["final_score"] and r["skip_reason"] == chosen[r["row_no"]]["skip_reason"]


def test_recommendations_file(spark, small_dir):
    kept = jobs.exclude_sources(spark, small_dir).select("row_ord").collect()
    kept = {r["row_ord"] for r in kept}
    alerts = [r for r in Tables(spark, small_dir).alert_log.select("row_ord", "src_ip", "threat_type").collect() if r["row_ord"] in kept]
    scored = {r["src_ip"]: r for r in jobs.blocklist(spark, small_dir).collect()}
    rows = jobs.recommendation_export(spark, small_dir)
    assert len(rows.columns) == 22
    rows = {r["ip"]: r for r in rows.collect()}
    assert rows.keys() == scored.keys() and rows
    for ip, r in rows.items():
        own = [a for a in alerts if a["src_ip"] == ip]
        threats = [value for value, _ in by_count(own, "threat_type")]
        assert r["attack_count_zh"] == str(len(own)) and r["main_threats_zh"] == "|".join(threats[:5])
        assert float(r["score_zh"]) == float(r["final_score"]) == scored[ip]["final_score"]
        assert float(r["base_score"]) == scored[ip]["base_score"] and r["advice_zh"] == scored[ip]["recommendation"]


def test_split_keeps_class_shares_and_even_folds(spark, data_root):
    rows = jobs.stratified_split(spark, f"{data_root}/sf0.01").collect()
    again = jobs.stratified_split(spark, f"{data_root}/sf0.01").collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)
    sizes = Counter(r["label"] for r in rows)
    assert Counter(r["label"] for r in rows if r["split"] == "test") == {c: round(0.2 * n) for c, n in sizes.items() if round(0.2 * n)}
    train = [r for r in rows if r["split"] == "train"]
    folds = min(5, *Counter(r["label"] for r in train).values())
    assert {r["fold"] for r in train} == set(range(folds)) and all(r["fold"] is None for r in rows if r["split"] == "test")
    for label in sizes:
        held = Counter(r["fold"] for r in train if r["label"] == label)
        assert max(held.values()) - min(held.get(f, 0) for f in range(folds)) <= 1


def test_equal_sources_train_as_one_weighted_row(spark):
    rows = [(f"192.0.2.{i}", 10 * (i % 3), 1, 1.0, 5, 1, 0, i % 2, "train", 0) for i in range(60)]
    names = ["source_ip", *model.FEATURES, "label", "split", "fold"]
    joined = model.weighted_rows(spark.createDataFrame(rows, names)).collect()
    assert len(joined) == 6 and {r["weight"] for r in joined} == {10.0}


def test_threat_model_learns_its_labels(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = {r["metric"]: r["value"] for r in jobs.train_threat_model(spark, folder).collect()}
    assert got["test_accuracy"] >= 0.9 and 0.9 <= got["cv_mean"] <= 1 and got["cv_two_std"] >= 0
    assert got["n_train"] + got["n_test"] == jobs.weak_labels(spark, folder).count()


def test_retention_reports_what_it_removes(spark, small_dir, tmp_path):
    spark.conf.set("bastion.work.dir", str(tmp_path))
    try:
        kept = jobs.apply_retention(spark, small_dir).count()
    finally:
        spark.conf.unset("bastion.work.dir")
    [report] = tmp_path.glob("retention-*/removed/*.json")
    assert json.loads(report.read_text())["removed"] == Tables(spark, small_dir).top_attackers.count() - kept > 0
