"""Alert exports: landing, time windows, row-budget segments and CSV sinks.

Time windows are half-open ranges on the alert time, so Parquet readers
push them down as row-group filters. Segment boundaries are planned from a
per-minute histogram whose size is bounded by the length of the range, not
by the number of alerts.
"""

from __future__ import annotations

import datetime as dt
import json
import sys
from zoneinfo import ZoneInfo

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bastion.sources.files import exists, write_text

# The export file name decides the dialect: the log platform's reports
# ("SIP-report-KsearchLog-" with a 10- or 14-digit stamp); anything else is
# a firewall report.
SIP_FILE_PATTERN = r"^SIP-report-KsearchLog-([0-9]{10}|[0-9]{14})\.xlsx$"
# Alert times are local to this zone.
LOCAL_ZONE = "Asia/Shanghai"
REQUIRED_COLUMNS = ["threat_type", "src_ip"]
ALERT_COLUMNS = ["row_ord", "source_file", "time", "src_ip", "threat_type", "severity", "url",
                 "packet"]


def dialect_of(source_file_col="source_file"):
    name = F.regexp_extract(F.col(source_file_col), r"([^/\\]*)$", 1)
    return F.when(name.rlike(SIP_FILE_PATTERN), F.lit("SIP")).otherwise(F.lit("AF"))


def conform_alerts(raw: DataFrame) -> DataFrame:
    """Check the alert schema; fails when threat type or source address is absent."""
    missing = [c for c in REQUIRED_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"alert export lacks required columns: {missing}")
    return raw


def ingest_alert_exports(raw: DataFrame) -> DataFrame:
    """Every delivered alert of every export file, tagged with its dialect and local day."""
    alerts = conform_alerts(raw)
    return alerts.select("row_ord", "source_file", dialect_of().alias("dialect"),
                         F.to_date("time").alias("day"), "time", "src_ip", "threat_type",
                         "severity", "url", "packet")


def write_alerts(alerts: DataFrame, path: str) -> None:
    """Write the alerts table partitioned by local day (re-running overwrites the same days).

    Rows are range-partitioned on (day, row_ord): the sampled ranges keep
    each task's files within one or a few days, and a day with a burst of
    alerts is split over several tasks instead of landing in one.
    """
    (alerts.repartitionByRange("day", "row_ord").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def day_window(as_of: dt.datetime, kind: str = "previous_day", zone: str = LOCAL_ZONE):
    """Half-open [start, end) of the previous local day or of the current one.

    A time with a zone of its own, such as a cluster's clock in UTC, is first
    taken to ``zone``, the one of the alert times; one without is local already.
    """
    if as_of.tzinfo is not None:
        as_of = as_of.astimezone(ZoneInfo(zone))
    day = dt.datetime(as_of.year, as_of.month, as_of.day)
    if kind == "previous_day":
        return day - dt.timedelta(days=1), day
    if kind == "today":
        return day, day + dt.timedelta(days=1)
    raise ValueError(f"unknown window kind: {kind}")


def window_scan(alerts: DataFrame, start: dt.datetime, end: dt.datetime,
                time_col: str = "time") -> DataFrame:
    """Alerts whose time lies in [start, end); null times are outside."""
    t = F.col(time_col)
    return alerts.filter((t >= F.lit(start).cast("timestamp_ntz")) & (t < F.lit(end).cast("timestamp_ntz")))


def _greedy_segments(pdf: pd.DataFrame, limit: int, start: dt.datetime,
                     end: dt.datetime) -> pd.DataFrame:
    """Cut the sorted minute histogram into segments of at most ``limit`` rows."""
    pdf = pdf.sort_values("minute")
    starts, counts = [start], [0]
    for minute, n in zip(pdf["minute"], pdf["n"]):
        if counts[-1] > 0 and counts[-1] + n > limit:
            starts.append(minute.to_pydatetime() if hasattr(minute, "to_pydatetime") else minute)
            counts.append(0)
        counts[-1] += int(n)
    ends = starts[1:] + [end]
    return pd.DataFrame({"segment_no": list(range(1, len(starts) + 1)), "seg_start": starts,
                         "seg_end": ends, "n": counts})


def row_budget_segments(alerts: DataFrame, start: dt.datetime, end: dt.datetime,
                        limit: int = 10_000) -> DataFrame:
    """Consecutive time segments of at most ``limit`` alerts, cut on calendar minutes.

    A minute that alone exceeds the limit forms one oversized segment.
    Segments cover [start, end) without gaps; each ends where the next starts.
    """
    in_range = window_scan(alerts.select("time"), start, end)
    minutes = (in_range.groupBy(F.date_trunc("minute", "time").cast("timestamp_ntz").alias("minute"))
               .agg(F.count(F.lit(1)).alias("n")))
    schema = "segment_no int, seg_start timestamp_ntz, seg_end timestamp_ntz, n bigint"
    # A zero-count row at the range start makes an empty range one empty segment.
    anchor = alerts.sparkSession.createDataFrame([(start, 0)], "minute timestamp_ntz, n bigint")
    # The histogram holds at most one row per minute of the range, so the
    # greedy cut runs as one small group.
    segs = (minutes.unionByName(anchor).withColumn("_one", F.lit(1)).groupBy("_one")
            .applyInPandas(lambda pdf: _greedy_segments(pdf, limit, start, end), schema))
    return segs.withColumn("oversized", F.col("n") > limit)


# Minute maps up to this many rows (about four years of minutes) are broadcast.
BROADCAST_MINUTES = 2_000_000


def segment_rows(alerts: DataFrame, segments: DataFrame) -> DataFrame:
    """Alerts in range tagged with their segment number (equi-join on the minute).

    Segments are contiguous and cut on minute boundaries, so each segment
    expands to the minutes it covers: one row per minute of the range,
    bounded by the range's length whatever the number of alerts. The range
    bounds are read first so the time filter reaches the Parquet scan.
    """
    bounds = segments.agg(F.min("seg_start").alias("lo"), F.max("seg_end").alias("hi")).first()
    if bounds["lo"] is None:
        return alerts.limit(0).withColumn("segment_no", F.lit(None).cast("int"))
    lo, hi = bounds["lo"], bounds["hi"]
    minute = F.date_trunc("minute", "time").cast("timestamp_ntz")
    rows = window_scan(alerts, lo, hi).withColumn("_minute", minute)
    step = F.expr("INTERVAL 1 MINUTE")
    first = F.date_trunc("minute", "seg_start").cast("timestamp_ntz")
    last = F.date_trunc("minute", F.col("seg_end") - F.expr("INTERVAL 1 MICROSECOND")).cast("timestamp_ntz")
    minutes = segments.select("segment_no", F.explode(F.sequence(first, last, step)).alias("_minute"))
    if (hi - lo).total_seconds() / 60 <= BROADCAST_MINUTES:
        minutes = F.broadcast(minutes)
    return rows.join(minutes, "_minute").drop("_minute")


def segmented_export(alerts: DataFrame, segments: DataFrame, out_dir: str,
                     overwrite: bool = False, dry_run: bool = False) -> dict:
    """Write one numbered folder of Parquet per segment and a manifest.

    Refuses to write into an existing export unless ``overwrite``; a dry
    run only returns the plan.
    """
    plan = segments.orderBy("segment_no").collect()  # one row per segment
    manifest = {"segments": [{"segment_no": r["segment_no"], "start": str(r["seg_start"]),
                              "end": str(r["seg_end"]), "n": r["n"]} for r in plan],
                "segment_count": len(plan), "sum_of_segments": sum(r["n"] for r in plan)}
    if dry_run:
        manifest["written"] = False
        return manifest
    spark = alerts.sparkSession
    if exists(spark, f"{out_dir}/manifest.json") and not overwrite:
        raise FileExistsError(f"export already exists: {out_dir}")
    rows = segment_rows(alerts, segments)
    (rows.repartition("segment_no").write.mode("overwrite").partitionBy("segment_no")
     .parquet(f"{out_dir}/segments"))
    manifest["total_rows"] = spark.read.parquet(f"{out_dir}/segments").count()
    manifest["written"] = True
    write_text(spark, f"{out_dir}/manifest.json", json.dumps(manifest, ensure_ascii=False, indent=2))
    return manifest


# Bytes of text that a CSV file holds at most; a reader takes a file as one value, which ends at 2 GB.
CSV_FILE_BYTES = 1 << 29


def write_csv(df: DataFrame, path: str, file_rows: int = 20_000) -> None:
    """Header CSV, plain UTF-8, every field quoted, quotes doubled.

    Empty text is written as null so both read back the same way. A file holds
    ``file_rows`` rows at most, and fewer if the longest row, as often as that,
    would exceed ``CSV_FILE_BYTES``: quoted line breaks keep a reader from
    splitting files, so each has to fit into one task.
    """
    texts = [F.coalesce(F.octet_length(f.name), F.lit(0)).cast("long") for f in df.schema.fields if f.dataType.simpleString() == "string"]
    longest = df.agg(F.max(sum(texts, F.lit(1)))).first()[0] or 1
    file_rows = max(1, min(file_rows, CSV_FILE_BYTES // longest))
    cols = [F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name)
            if f.dataType.simpleString() == "string" else F.col(f.name) for f in df.schema.fields]
    (df.select(*cols).write.mode("overwrite")
     .option("header", True).option("encoding", "UTF-8").option("quoteAll", True)
     .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("maxRecordsPerFile", file_rows).option("ignoreTrailingWhiteSpace", False).option("nullValue", "").csv(path))


def read_csv(spark, path: str, columns, batch_rows: int = 10_000) -> DataFrame:
    """Read back a header CSV file set written by ``write_csv``, all columns as text.

    Every part file is parsed inside its own task with the standard CSV
    reader, which keeps multi-line fields and every character (Spark's own
    CSV reader drops NUL characters, Arrow's rejects them). Rows are handed
    back in Arrow batches of ``batch_rows``. A leading byte-order mark is
    tolerated; empty fields read back as null.
    """
    import csv
    import io

    import pyarrow as pa

    columns = list(columns)
    arrow_schema = pa.schema([(c, pa.string()) for c in columns])
    spark_schema = ", ".join(f"`{c}` string" for c in columns)

    def to_batch(rows, positions):
        arrays = [pa.array([(r[i] or None) if i < len(r) else None for r in rows], pa.string())
                  for i in positions]
        return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    def parse(batches):
        csv.field_size_limit(sys.maxsize)  # packets can be longer than the default allows
        for batch in batches:
            for content in batch.column("content").to_pylist():
                text = content.decode("utf-8")
                if text.startswith("\ufeff"):
                    text = text[1:]
                reader = csv.reader(io.StringIO(text, newline=""), doublequote=True, strict=True)
                header = next(reader, None)
                if header is None:
                    continue
                positions = [header.index(c) for c in columns]
                rows = []
                for row in reader:
                    rows.append(row)
                    if len(rows) >= batch_rows:
                        yield to_batch(rows, positions)
                        rows = []
                if rows:
                    yield to_batch(rows, positions)

    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.csv")
             .load(path).select("content"))
    return files.mapInArrow(parse, spark_schema)
