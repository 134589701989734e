"""Daily runs over many days: a batch backfill and its streaming form.

A daily run scores the previous local day's kept alerts at 08:30 and uses
the earlier days' runs as history. Base scores depend only on the day, so
every (day, source) is scored in one pass with per-day normalisers. The
history component is a recurrence (it depends on whether earlier days
recommended the source), so it is an ordered fold over each source's days.
A source has at most one row per day of the range, so the fold's list is
bounded by the length of the range, not by the number of alerts.
"""

from __future__ import annotations

import datetime as dt
import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StructField, StructType

from bastion.functions import rules
from bastion.functions.text import py_round
from bastion.operators import exclusions, scoring
from bastion.sources.files import exists

KEY_SEP = "|"
# The history a source carries from day to day: how many runs scored it,
# the days of the last week it was scored, the last such day, how often it
# was recommended, and its best score with that score's tier.
STATE_TYPE = ("struct<runs:int,recent:array<date>,last:date,rec:int,best:double,best_tier:string,"
              "out:array<struct<day:date,base_score:double,history_score:int,final_score:double,"
              "recommendation:string,is_recommended:boolean,prior_runs:int,recent_runs:int>>>")


def _day_of_key(c):
    return F.to_date(F.substring_index(c, KEY_SEP, 1))


def daily_base_scores(kept: DataFrame) -> DataFrame:
    """Base score of every (local day, source) as that day's run computes it."""
    keyed = (kept.filter(F.col("time").isNotNull() & F.col("src_ip").isNotNull())
             .withColumn("src_ip", F.concat_ws(KEY_SEP, F.date_format(F.to_date("time"), "yyyy-MM-dd"),
                                               F.col("src_ip"))))
    scored = scoring.score_sources(keyed, segment_of=_day_of_key, read_packets=True)
    key = F.col("src_ip")
    current_risk = ((F.col("severity") > 0) | (F.col("payload") > 0)
                    | F.exists("stages", lambda s: s != rules.RECON_STAGE))
    return scored.select(_day_of_key(key).alias("day"),
                         F.expr(f"substring(src_ip, instr(src_ip, '{KEY_SEP}') + 1)").alias("src_ip"),
                         "attack_count", "base_score", current_risk.alias("current_risk"))


def _tier(score):
    expr = None
    for threshold, tier in rules.TIERS:
        expr = F.when(score >= threshold, F.lit(tier)) if expr is None else expr.when(score >= threshold,
                                                                                       F.lit(tier))
    return expr.otherwise(F.lit(rules.TIER_OBSERVE))


def _step(acc, x):
    """One day of a source: history points from earlier days, then the day's scores."""
    day = x["day"]
    week_ago = F.date_sub(day, 7)
    prior = acc["runs"]
    recent = F.size(F.filter(acc["recent"], lambda d: d >= week_ago))
    fresh = F.coalesce(F.datediff(day, acc["last"]) <= 2, F.lit(False))
    reached = F.coalesce(acc["best_tier"].isin(rules.MONITOR_OR_HIGHER), F.lit(False))
    runs_pts = F.when(prior >= 4, 9).when(prior >= 2, 6).when(prior == 1, 3).otherwise(0)
    hist = F.least(runs_pts + F.when(recent > 0, 3).otherwise(0) + F.when(fresh, 2).otherwise(0)
                   + F.when(acc["rec"] > 0, 3).when(reached, 2).otherwise(0), F.lit(rules.HISTORY_CAP))
    final = F.least(F.lit(100.0), py_round(x["base_score"] + hist, 1))
    tier = _tier(final)
    recommended = ((x["base_score"] >= rules.RECOMMEND_MIN_BASE) & (final >= rules.RECOMMEND_MIN_FINAL)
                   & x["current_risk"])
    better = acc["best"].isNull() | (final >= acc["best"])
    row = F.struct(day.alias("day"), x["base_score"].alias("base_score"),
                   hist.cast("int").alias("history_score"), final.alias("final_score"),
                   tier.alias("recommendation"), recommended.alias("is_recommended"),
                   prior.alias("prior_runs"), recent.alias("recent_runs"))
    # Days are folded in order, so a day older than this one's week can never
    # count as recent again: the list keeps at most a week of days.
    return F.struct((acc["runs"] + 1).alias("runs"),
                    F.filter(F.concat(acc["recent"], F.array(day)), lambda d: d >= week_ago)
                    .alias("recent"),
                    day.alias("last"),
                    (acc["rec"] + F.when(recommended, 1).otherwise(0)).alias("rec"),
                    F.when(better, final).otherwise(acc["best"]).alias("best"),
                    F.when(better, tier).otherwise(acc["best_tier"]).alias("best_tier"),
                    F.concat(acc["out"], F.array(row)).alias("out")).cast(STATE_TYPE)


def fold_history(bases: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Final scores per (day, source), each day seeing only earlier days as history.

    ``initial`` carries the state recorded by earlier runs (see
    ``advance_state``): per source its runs, recent days, last day, times
    recommended, best score and that score's tier.
    """
    days = (bases.groupBy("src_ip")
            .agg(F.array_sort(F.collect_list(F.struct("day", "base_score", "current_risk")))
                 .alias("days")))
    empty = F.struct(F.lit(0).alias("runs"), F.array().cast("array<date>").alias("recent"),
                     F.lit(None).cast("date").alias("last"), F.lit(0).alias("rec"),
                     F.lit(None).cast("double").alias("best"), F.lit(None).cast("string").alias("best_tier"),
                     F.array().alias("out")).cast(STATE_TYPE)
    if initial is not None:
        days = days.join(initial, "src_ip", "left")
        start = F.when(F.col("runs").isNull(), empty).otherwise(
            F.struct(F.col("runs").cast("int").alias("runs"),
                     F.coalesce("recent", F.array().cast("array<date>")).alias("recent"),
                     F.col("last").alias("last"), F.col("rec").cast("int").alias("rec"),
                     F.col("best").alias("best"), F.col("best_tier").alias("best_tier"),
                     F.array().alias("out")).cast(STATE_TYPE))
    else:
        start = empty
    folded = days.select("src_ip", F.aggregate("days", start, _step)["out"].alias("out"))
    return folded.select("src_ip", F.explode("out").alias("r")).select(
        F.col("r.day").alias("day"), "src_ip", "r.base_score", "r.history_score", "r.final_score",
        "r.recommendation", "r.is_recommended", "r.prior_runs", "r.recent_runs")


SCORED_COLUMNS = "src_ip string, base_score double, history_score int, final_score double, " \
    "recommendation string, is_recommended boolean, prior_runs int, recent_runs int, day date"
STATE_COLUMNS = "src_ip string, runs int, recent array<date>, last date, rec int, best double, " \
    "best_tier string"


def advance_state(state: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """The per-source history state after newly scored days.

    Only the new rows are aggregated (one list entry per new day of a
    source), then merged with the previous state; the state has one row per
    source however many days were scored before.
    """
    latest = new_rows.groupBy("src_ip").agg(
        F.count(F.lit(1)).alias("n_new"),
        F.collect_list("day").alias("days_new"),
        F.count_if("is_recommended").alias("rec_new"),
        F.max_by(F.struct("final_score", "recommendation"), F.struct("final_score", "day"))
        .alias("best_new"))
    if state is None:
        state = new_rows.sparkSession.createDataFrame([], STATE_COLUMNS)
    merged = state.join(latest, "src_ip", "full_outer")
    last = F.greatest(F.col("last"), F.array_max("days_new"))
    seen = F.concat(F.coalesce("recent", F.array().cast("array<date>")),
                    F.coalesce("days_new", F.array().cast("array<date>")))
    # New days are later than every recorded one, so they win ties.
    take_new = F.col("best_new").isNotNull() & (F.col("best").isNull()
                                                | (F.col("best_new.final_score") >= F.col("best")))
    return merged.select(
        "src_ip",
        (F.coalesce("runs", F.lit(0)) + F.coalesce("n_new", F.lit(0))).cast("int").alias("runs"),
        F.filter(seen, lambda d: d >= F.date_sub(last, 7)).alias("recent"),
        last.alias("last"),
        (F.coalesce("rec", F.lit(0)) + F.coalesce("rec_new", F.lit(0))).cast("int").alias("rec"),
        F.when(take_new, F.col("best_new.final_score")).otherwise(F.col("best")).alias("best"),
        F.when(take_new, F.col("best_new.recommendation")).otherwise(F.col("best_tier"))
        .alias("best_tier"))


def daily_backfill(alerts: DataFrame, exclusion_entries: DataFrame) -> DataFrame:
    """Per local day and source: the scores and blocklist membership of consecutive daily runs."""
    kept = exclusions.exclude_sources(alerts, exclusion_entries)
    return fold_history(daily_base_scores(kept))


# ── late alerts ──────────────────────────────────────────────────

def is_late() -> Column:
    """Whether an alert was delivered later than the day after its own, when its day had been scored."""
    return F.coalesce(F.datediff(F.to_date("ingest_time"), F.to_date("time")) > 1, F.lit(False))


def record_days(scored: DataFrame, recorded: str) -> None:
    """Write daily scores by day; a day that is recorded already is replaced, others stay as they are."""
    (scored.repartitionByRange("day", "src_ip").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(recorded))


def rescore_late_days(alerts: DataFrame, exclusion_entries: DataFrame, recorded: str, work: str) -> DataFrame:
    """Rerun the daily scoring from the first day with a late alert, and say what changed.

    ``recorded`` is the folder of ``record_days``. Earlier days are only read,
    for the history they give; later ones are scored from all alerts and
    replaced. Returns, per rescored day and source with enough alerts, its
    number of alerts, final score and blocklist membership before and after.
    The comparison is kept in ``work`` before the record changes.
    """
    spark = alerts.sparkSession
    kept = (exclusions.exclude_sources(alerts, exclusion_entries)
            .filter(F.col("time").isNotNull() & F.col("src_ip").isNotNull()))
    first = kept.filter(is_late()).agg(F.to_date(F.min("time"))).first()[0] or dt.date.max
    before = spark.read.schema(SCORED_COLUMNS).parquet(recorded)
    touched = kept.filter(F.col("time") >= F.lit(dt.datetime.combine(first, dt.time())).cast("timestamp_ntz"))
    state = advance_state(None, before.filter(F.col("day") < F.lit(first)))
    fold_history(daily_base_scores(touched), state).write.parquet(f"{work}/rescored")
    after = spark.read.parquet(f"{work}/rescored")

    def outcome(scored: DataFrame, name: str) -> DataFrame:
        return scored.select("day", "src_ip", F.col("final_score").alias(f"{name}_score"),
                             F.col("is_recommended").alias(f"{name}_blocked"))

    counts = (touched.groupBy(F.to_date("time").alias("day"), "src_ip")
              .agg(F.count_if(~is_late()).alias("first_count"), F.count(F.lit(1)).alias("final_count")))
    changes = (outcome(after, "final").join(counts, ["day", "src_ip"])
               .join(outcome(before, "first"), ["day", "src_ip"], "left")
               .select("day", "src_ip", "first_count", "final_count", "first_score", "final_score",
                       F.coalesce("first_blocked", F.lit(False)).alias("first_blocked"), "final_blocked"))
    changes.write.parquet(f"{work}/changes")
    record_days(after, recorded)
    return spark.read.parquet(f"{work}/changes")


# ── streaming ────────────────────────────────────────────────────

# Every micro-batch writes its own folders below these and changes no earlier one, so a retried
# batch replaces its partial output. ``closed`` lists the days that a batch scored; the latest
# batch that lists a day holds its valid scores.
def _state_paths(state_dir: str) -> dict:
    return {name: f"{state_dir}/{name}" for name in ("landing", "scores", "state", "closed", "checkpoint")}


def _closed_days(spark: SparkSession, paths: dict, before: int) -> list[tuple[int, dt.date]]:
    """(batch, day) of all days scored by batches before this one; a few rows for each calendar day."""
    if not exists(spark, paths["closed"]):
        return []
    closed = spark.read.schema("day date, batch long").parquet(paths["closed"])
    return [(row["batch"], row["day"]) for row in closed.filter(F.col("batch") < before).distinct().collect()]


def _valid_scores(spark: SparkSession, paths: dict, closed: list[tuple[int, dt.date]]) -> DataFrame:
    """The recorded scores of all closed days, each from the last batch that scored it."""
    scores = spark.createDataFrame([], f"{SCORED_COLUMNS}, batch long")
    if closed:
        scores = spark.read.schema(scores.schema).parquet(paths["scores"])
    latest = {day: batch for batch, day in sorted(closed)}
    valid = spark.createDataFrame([(day, batch) for day, batch in latest.items()], "day date, batch long")
    return scores.join(F.broadcast(valid), ["day", "batch"], "left_semi").drop("batch")


def _state_before(spark: SparkSession, paths: dict, first: dt.date, closed: list[tuple[int, dt.date]]) -> DataFrame | None:
    """The history state of all sources as it stood before ``first``.

    It starts from the latest snapshot that covers earlier days only and that
    no later batch has rescored, and adds the recorded days in between.
    """
    state, since = None, dt.date.min
    if exists(spark, paths["state"]):
        snapshots = spark.read.schema(f"{STATE_COLUMNS}, batch long, until date").parquet(paths["state"])
        usable = [(until, batch) for batch, until in map(tuple, snapshots.select("batch", "until").distinct().collect())
                  if until <= first and all(day >= until for later, day in closed if later > batch)]
        if usable:
            since, batch = max(usable)
            state = snapshots.filter((F.col("batch") == batch) & (F.col("until") == F.lit(since))).drop("batch", "until")
    between = [(batch, day) for batch, day in closed if since <= day < first]
    if between:
        state = advance_state(state, _valid_scores(spark, paths, between))
    return state


def _score_closed_days(landed: DataFrame, paths: dict, exclusion_entries: DataFrame,
                       batch_id: int, lateness_days: int) -> None:
    """Score every closed day that is new or that this batch has added alerts to, and all closed days after it.

    A day is closed once an alert has arrived from more than ``lateness_days``
    after it. Alerts dated later than their own delivery close nothing; they
    wait for their day.
    """
    spark = landed.sparkSession
    delivered = landed.filter(F.col("day") <= F.to_date("ingest_time"))
    open_from = delivered.agg(F.date_sub(F.max("day"), lateness_days)).first()[0]
    if open_from is None:
        return
    over = landed.filter(F.col("day") < F.lit(open_from))
    closed = _closed_days(spark, paths, batch_id)
    scored_days = {day for _, day in closed}
    added = over.groupBy("day").agg(F.max("batch").alias("batch")).collect()
    due = [row["day"] for row in added if row["day"] not in scored_days or row["batch"] == batch_id]
    if not due:
        return
    first = min(due)
    todo = over.filter(F.col("day") >= F.lit(first))
    state = _state_before(spark, paths, first, closed)
    kept = exclusions.exclude_sources(todo.drop("day", "batch"), exclusion_entries)
    out = f"{paths['scores']}/batch={batch_id}"
    scored = fold_history(daily_base_scores(kept), state)
    scored.write.mode("overwrite").partitionBy("day").parquet(out)
    written = spark.read.schema(scored.schema).parquet(out)
    advance_state(state, written).write.mode("overwrite").parquet(f"{paths['state']}/batch={batch_id}/until={open_from}")
    days = [(row["day"],) for row in added if row["day"] >= first]
    spark.createDataFrame(days, "day date").write.mode("overwrite").parquet(f"{paths['closed']}/batch={batch_id}")


def incremental_blocklist(spark: SparkSession, alerts_path: str, exclusion_entries: DataFrame,
                          state_dir: str, max_files_per_trigger: int | None = None,
                          lateness_days: int = 0) -> DataFrame:
    """Read alerts as a stream, land them by day, and score each day once it is closed.

    Every micro-batch lands its alerts by day and scores the days that have
    closed since, starting from the recorded history. Alerts delivered late,
    for a day already scored, rescore it and the closed days after it, whose
    history it belongs to: after every batch the result is what
    ``daily_backfill`` gives for the closed days. ``lateness_days`` keeps days
    open for sensors that deliver later than others. The stream's checkpoint
    and the recorded days make a restart resume where it stopped.
    """
    paths = _state_paths(state_dir)
    schema = spark.read.parquet(alerts_path).schema
    landing_schema = StructType([*schema.fields, StructField("batch", LongType()), StructField("day", DateType())])
    folder, name = alerts_path.rstrip("/").rsplit("/", 1)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(folder)

    def land(batch: DataFrame, batch_id: int) -> None:
        (batch.filter(F.col("time").isNotNull()).withColumn("day", F.to_date("time"))
         .write.mode("overwrite").partitionBy("day").parquet(f"{paths['landing']}/batch={batch_id}"))
        landed = batch.sparkSession.read.schema(landing_schema).parquet(paths["landing"])
        _score_closed_days(landed, paths, exclusion_entries, batch_id, lateness_days)

    query = (stream.writeStream.foreachBatch(land)
             .option("checkpointLocation", paths["checkpoint"])
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return _valid_scores(spark, paths, _closed_days(spark, paths, sys.maxsize))
