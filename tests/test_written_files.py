"""Files that jobs write beside their results, read back."""

from __future__ import annotations

import glob
import json

import pytest

from bastion.plans import jobs
from bastion.sources import alerts as alert_sources
from bastion.sources.tables import Tables


@pytest.fixture
def out(spark, tmp_path):
    """The folder that jobs write below during one test."""
    spark.conf.set("bastion.work.dir", str(tmp_path))
    yield tmp_path
    spark.conf.unset("bastion.work.dir")


def report(spark, out, pattern):
    return spark.read.json(glob.glob(str(out / pattern))[0]).collect()


def test_reports_beside_results(spark, small_dir, out):
    alerts = Tables(spark, small_dir).alert_log
    top = [r["src_ip"] for r in jobs.top_sources(spark, small_dir).collect()]
    found = report(spark, out, "top-sources-*/search")[0]
    assert found["ip_list"] == ",".join(top) and found["search"] == f"src_ip:({' OR '.join(top)})"
    jobs.defense_posture(spark, small_dir)
    assert sum(r["n"] for r in report(spark, out, "defense-posture-*/severities")) == alerts.count()
    matched = jobs.reconcile_blocked(spark, small_dir).filter("matched").count()
    assert report(spark, out, "top-attackers-*/matched")[0]["matched_rows"] == matched
    jobs.blacklist_scan(spark, small_dir)
    assert report(spark, out, "blacklist-*/rejected")[0]["rejected"] > 0
    assert jobs.blacklist_scan(spark, str(out)).count() == 0


def test_export_writes_a_manifest_and_refuses_to_overwrite(spark, small_dir, tmp_path):
    alerts = Tables(spark, small_dir).alert_log
    segments = alert_sources.row_budget_segments(alerts, jobs.EXPORT_START, jobs.EXPORT_END, limit=500).persist()
    path = f"file://{tmp_path}/export"
    alert_sources.segmented_export(alerts, segments, path)
    manifest = json.loads((tmp_path / "export" / "manifest.json").read_text())
    assert manifest["total_rows"] == manifest["sum_of_segments"] > 0 and manifest["segment_count"] == segments.count()
    with pytest.raises(FileExistsError):
        alert_sources.segmented_export(alerts, segments, path)
    alert_sources.segmented_export(alerts, segments, path, overwrite=True)


def test_very_long_fields_survive_the_csv_file(spark, tmp_path):
    # Made-up packets: one far beyond the usual field limit, one with quotes, NUL and line breaks.
    rows = [(1, "x" * 10_000_000), (2, 'a "b"\r\n\x00, c'), (3, None)]
    alert_sources.write_csv(spark.createDataFrame(rows, "n int, packet string"), str(tmp_path / "csv"), file_rows=1)
    back = alert_sources.read_csv(spark, str(tmp_path / "csv"), ["n", "packet"]).collect()
    assert sorted((int(r["n"]), r["packet"]) for r in back) == rows


def test_full_run_blocks_the_best_rows_of_its_own_file(spark, small_dir, out):
    entries = [r["url"] for r in jobs.full_block_run(spark, small_dir).orderBy("seq").collect()]
    chosen = spark.read.parquet(glob.glob(str(out / "block-run-*/selection"))[0]).orderBy("row_no").collect()
    assert [r["row_no"] for r in chosen] == list(range(1, len(chosen) + 1))
    file_scores = [float(r["final_score"]) for r in chosen]
    assert file_scores == sorted(file_scores, reverse=True)
    assert entries == [r["ip"] for r in chosen if r["selected"]]
    assert report(spark, out, "block-run-*/plan")[0]["n_targets"] == len(entries)
