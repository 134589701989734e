"""Stored workbooks: header rows, aliases, failures. The workbooks and their alerts are made up for the test."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from bastion.plans import jobs
from bastion.sources import exports
from test_workbooks import write_xlsx

ALIASES = {"time": ["Time"], "threat_type": ["Attack", "Threat"], "src_ip": ["Source IP"], "data_source": ["Source"]}


def test_exact_headers_come_first_and_taken_ones_stay_taken():
    places = dict(zip(exports.ALERT_COLUMNS, exports.bind_headers(["Source IP (ext)", "Threat", "Data source", "Time"], ALIASES)))
    assert (places["time"], places["threat_type"], places["src_ip"], places["data_source"]) == (3, 1, 0, 2)


def test_workbooks_land_by_their_own_header_row(spark, tmp_path):
    head = ["Time", " Threat ", "Source IP", None, "src_port"]
    books = {
        "AF-report-1.xlsx": [["note"]] * 11 + [head, ["2026/03/01 10:00:00", "x", "1.2.3.4", "gone", 443], [None, None, None, "gone"]],
        "SIP-report-KsearchLog-2026030110.xlsx": [[None]] * 7 + [head, ["2026-02-30 10:00:00", " x ", "5.6.7.8"]],
        "empty.xlsx": [[None]] * 11 + [head],
        "AF-report-2.xlsx": [[None]] * 11 + [["Time", "Threat"], ["2026-03-01 10:00:00", "x"]],
    }
    rows = []
    for i, (name, sheet) in enumerate(books.items()):
        write_xlsx(str(tmp_path / name), sheet)
        rows.append((i, f"sensor/{name}", (tmp_path / name).read_bytes()))
    table = spark.createDataFrame(rows, "file_no long, file_name string, content binary")
    found = exports.scan_exports(table)
    assert [(r["file_no"], r["sheet_row"], r["dialect"], r["cells"]) for r in found.orderBy("file_no").collect()] == [
        (0, 13, "AF", ["2026/03/01 10:00:00", "x", "1.2.3.4", "443"]), (1, 9, "SIP", ["2026-02-30 10:00:00", " x ", "5.6.7.8", None]),
        (3, 13, "AF", ["2026-03-01 10:00:00", "x"])]
    aliases = [(i, f, a) for i, (f, a) in enumerate((f, a) for f, names in (ALIASES | {"src_port": ["src_port"]}).items() for a in names)]
    alerts = exports.conform_exports(found, spark.createDataFrame(aliases, "alias_no long, field string, alias string"))
    assert [(r["time"], r["threat_type"], r["src_port"]) for r in alerts.orderBy("file_no").collect()] == [
        (dt.datetime(2026, 3, 1, 10), "x", 443), (None, " x ", None)]
    assert sorted(r["file_no"] for r in exports.failed_exports(table, alerts).collect()) == [2, 3]


def test_feedback_counts_every_verdict_once(spark, odd_dir):
    found = jobs.verdict_feedback(spark, odd_dir)
    assert found.filter("verdicts != no_actor + unknown + changed + unchanged").count() == 0
    assert found.agg(F.sum("verdicts")).first()[0] == spark.read.parquet(f"{odd_dir}/actor_verdicts.parquet").count()
    added = jobs.merge_verdicts(spark, odd_dir).count() - jobs.blacklist_scan(spark, odd_dir).count()
    assert found.agg(F.sum("inserted")).first()[0] == added
