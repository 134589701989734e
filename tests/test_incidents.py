"""Episodes, intrusions and the volume forecast against plain Python, on the stored tables."""

from __future__ import annotations

import datetime as dt
import statistics
from collections import Counter, defaultdict

import pytest
from bastion.operators.profile import outcome_class
from bastion.operators.scoring import score_stage
from bastion.plans import jobs
from bastion.sources.tables import Tables


def delivered_once(alerts):
    """The first row of every alert, however many files delivered it."""
    groups = defaultdict(lambda: defaultdict(list))
    for row in sorted(alerts, key=lambda r: r["row_ord"]):
        content = tuple(v for k, v in row.items() if k not in ("row_ord", "source_file", "ingest_time"))
        groups[content][row["source_file"]].append(row)
    out = []
    for files in groups.values():
        for i in range(max(map(len, files.values()))):
            out.append(min((rows[i] for rows in files.values() if len(rows) > i), key=lambda r: r["row_ord"]))
    return out


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def stored(spark, request):
    folder = request.getfixturevalue(request.param)
    alerts = Tables(spark, folder).alert_log
    rows = [r.asDict() for r in alerts.withColumn("outcome", outcome_class()).withColumn("stage", score_stage()).collect()]
    return folder, rows


def test_forecast(spark, stored):
    folder, rows = stored
    next_day = max(r["ingest_time"] for r in rows).date()
    days = defaultdict(Counter)
    for r in delivered_once(rows):
        if r["time"] and r["time"].date() < next_day and (next_day - r["time"].date()).days % 7 == 0:
            days[r["time"].date()][r["time"].hour] += 1
    found = {r["hour"]: tuple(r) for r in jobs.alert_volume_forecast(spark, folder).collect()}
    assert days and found == {h: (next_day, h, len(days), statistics.median(c[h] for c in days.values()), max(c[h] for c in days.values()))
                              for h in range(24)}
