"""The stream after every delivery: late, misdated and undated alerts give what a backfill gives. All alerts are made up."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from bastion.streaming import daily

COLUMNS = ["day", "src_ip", "base_score", "history_score", "final_score", "recommendation", "is_recommended", "prior_runs", "recent_runs"]
THREATS = ["SQL注入", "端口扫描", "XSS", "WebShell上传", "弱口令"]


def rows(df):
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


@pytest.fixture(scope="module")
def alert(spark, small_dir):
    """A function that fills an alert's other columns with nulls."""
    schema = spark.read.parquet(f"{small_dir}/alert_log.parquet").schema
    number = iter(range(10**9))

    def made(day, delivered, src, hour=5):
        time = None if day is None else dt.datetime.combine(day, dt.time(hour, random.randrange(60), 0, 8))
        given = {"row_ord": next(number), "source_file": "f", "ingest_time": dt.datetime.combine(delivered, dt.time(8, 30)), "time": time,
                 "src_ip": src, "threat_type": random.choice(THREATS), "severity": random.choice(["高危", "低危"]), "log_type": "x",
                 "dst_ip": "d", "dst_port": 1}
        return tuple(given.get(name) for name in schema.names)
    return made, schema


def test_every_delivery_leaves_what_a_backfill_gives(spark, alert, tmp_path):
    made, schema = alert
    random.seed(9)
    day = [dt.date(2026, 3, 1) + dt.timedelta(i) for i in range(9)]

    def busy(i, delivered=None, sources=("a", "b", "c")):
        return [made(day[i], delivered or day[i + 1], s, h) for s in sources for h in range(random.randint(2, 9))]

    deliveries = [
        [made(None, day[0], "a")],                                                 # nothing with a time
        busy(0) + busy(1) + busy(2) + [made(dt.date(2031, 1, 1), day[2], "a")],    # one alert dated years ahead
        busy(4) + busy(1, day[5], ["b", "z"]),                                     # late for a scored day; a new source
    ]
    folder = tmp_path / "alerts"
    nobody = spark.createDataFrame([], "ip string, reason string, origin string")
    for i, delivery in enumerate(deliveries):
        spark.createDataFrame(delivery, schema).coalesce(1).write.mode("append").parquet(str(folder))
        streamed = rows(daily.incremental_blocklist(spark, f"{folder}/part-*.parquet", nobody, str(tmp_path / "state")))
        alerts = spark.read.parquet(str(folder))
        last = alerts.filter(F.to_date("time") <= F.to_date("ingest_time")).agg(F.to_date(F.max("time"))).first()[0]
        expected = rows(daily.daily_backfill(alerts, nobody).filter(F.col("day") < F.lit(last))) if last else []
        assert streamed == expected, i
    assert streamed
