"""The forecast of returning sources: its quality, its rules, and that later runs leave it as it was."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from bastion.operators.returning import returning_attackers
from bastion.plans import jobs
from bastion.sources.tables import Tables


def by_day(df):
    out = {}
    for r in df.collect():
        assert (r["as_of"], r["source_ip"]) not in out
        out[r["as_of"], r["source_ip"]] = (r["probability"], r["returned"])
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_days_sources_and_later_runs(spark, data_root, folder):
    t = Tables(spark, os.path.join(data_root, folder))
    day_of = {}
    for r in t.executions.collect():
        day_of.setdefault(r["execution_id"], set()).add(r["execution_time"].date())
    attacks = {(r["source_ip"], day) for r in t.ip_observations.collect() if (r["source_ip"] or "").strip()
               for day in day_of.get(r["execution_id"], ())}
    latest = max(d for days in day_of.values() for d in days)
    earlier = latest - dt.timedelta(days=7)
    found = by_day(returning_attackers(t.ip_observations, t.executions))
    assert set(found) == {(as_of, s) for as_of in (latest, earlier) for s, d in attacks if d <= as_of}
    back = {s for s, d in attacks if d > earlier}
    assert all(returned == (None if as_of == latest else s in back) for (as_of, s), (_, returned) in found.items())
    assert all(0 <= p <= 1 for p, _ in found.values())

    # Without the last week's runs, a forecast for the last day left is made from the same history.
    cut = max(d for days in day_of.values() for d in days if d <= earlier)
    if cut == earlier:
        before = by_day(returning_attackers(t.ip_observations, t.executions.filter(F.to_date("execution_time") <= cut)))
        assert {s: p for (d, s), (p, _) in before.items() if d == cut} == {s: p for (d, s), (p, _) in found.items() if d == earlier}


def test_sources_that_return_have_the_higher_chance(spark, data_root):
    rows = jobs.returning_attackers(spark, os.path.join(data_root, "sf0.1")).filter("returned is not null").collect()
    back = [r["probability"] for r in rows if r["returned"]]
    gone = [r["probability"] for r in rows if not r["returned"]]
    ordered = sum((b > g) + (b == g) / 2 for b in back for g in gone) / (len(back) * len(gone))
    assert len(rows) >= 500 and ordered >= 0.65, ordered


def test_short_history(spark):
    runs = spark.createDataFrame([("a", dt.datetime(2026, 1, 1)), ("b", dt.datetime(2026, 1, 7))],
                                 "execution_id string, execution_time timestamp_ntz")
    seen = spark.createDataFrame([("a", "192.0.2.1"), ("b", "192.0.2.2"), ("b", " "), ("b", None), ("lost", "192.0.2.3")],
                                 "execution_id string, source_ip string")
    day = dt.date(2026, 1, 7)
    assert by_day(returning_attackers(seen, runs)) == {(day, "192.0.2.1"): (None, None), (day, "192.0.2.2"): (None, None)}
    assert by_day(returning_attackers(seen.limit(0), runs.limit(0))) == {}
