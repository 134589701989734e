"""How alerts develop: per source and day, across deliveries, runs and blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bastion.functions import rules
from bastion.functions.scalars import constant
from bastion.functions.text import strip
from bastion.sources.address_lists import blacklist_candidates

LOCAL_ZONE = "Asia/Shanghai"


def source_day_trend(alerts: DataFrame) -> DataFrame:
    """Per source and calendar day: its alerts, and the change against its last earlier day with alerts.

    ``prev_day``, ``prev_n`` and ``change`` are null on a source's first day.
    """
    days = (alerts.filter(F.col("src_ip").isNotNull() & F.col("time").isNotNull())
            .groupBy("src_ip", F.to_date("time").alias("day")).agg(F.count(F.lit(1)).alias("n")))
    last = Window.partitionBy("src_ip").orderBy("day")
    return (days.withColumn("prev_day", F.lag("day").over(last)).withColumn("prev_n", F.lag("n").over(last))
            .withColumn("change", F.col("n") - F.col("prev_n")))


def run_coverage(alerts: DataFrame, runs: DataFrame, zone: str = LOCAL_ZONE, run_zone: str = LOCAL_ZONE) -> DataFrame:
    """Days with alerts, the runs that analysed each, and whether none did.

    A run analyses the day before its own. Alert times are local to ``zone``, run
    times to ``run_zone``; neither depends on the session's time zone.
    """
    ran_at = F.convert_timezone(F.lit(run_zone), F.lit(zone), F.col("execution_time"))
    covered = runs.groupBy(F.date_sub(F.to_date(ran_at), 1).alias("day")).agg(F.count(F.lit(1)).alias("runs"))
    days = (alerts.filter(F.col("time").isNotNull()).groupBy(F.to_date("time").alias("day"))
            .agg(F.count(F.lit(1)).alias("alerts")))
    return (days.join(covered, "day", "left")
            .select("day", "alerts", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"), F.col("runs").isNull().alias("missed")))


def recommendation_backtest(scores: DataFrame, observations: DataFrame, runs: DataFrame, days: int = 7) -> DataFrame:
    """Per recommendation tier, how many scored sources were seen again within ``days`` days of the run.

    Runs of the last ``days`` days are left out: their sources still have time to
    return. An observation counts from the day after the run on.
    """
    ran = runs.groupBy("execution_id").agg(F.to_date(F.min("execution_time")).alias("day"))
    last = constant(ran.agg(F.max("day").alias("day")))
    tier = F.coalesce(strip("recommendation"), F.lit(""))
    judged = (scores.join(ran.filter(F.col("day") <= F.date_sub(last, days)), "execution_id")
              .select("source_ip", "day", tier.alias("tier"), F.lit(1).alias("scored"), F.lit(False).alias("seen")))
    sightings = (observations.filter(F.col("source_ip").isNotNull()).join(ran, "execution_id")
                 .select("source_ip", "day", F.lit(None).cast("string").alias("tier"), F.lit(0).alias("scored"), F.lit(True).alias("seen")))
    # A source has a row per day and tier at most, so looking ahead is short however often it was scored.
    per_day = (judged.unionByName(sightings).groupBy("source_ip", "day", "tier")
               .agg(F.sum("scored").alias("scored"), F.bool_or("seen").alias("seen")))
    ahead = Window.partitionBy("source_ip").orderBy(F.unix_date("day").cast("bigint")).rangeBetween(1, days)
    back = F.coalesce(F.bool_or("seen").over(ahead), F.lit(False))
    return (per_day.withColumn("back", back).filter(F.col("scored") > 0).groupBy("tier")
            .agg(F.sum("scored").alias("scored"), F.sum(F.when(F.col("back"), F.col("scored")).otherwise(0)).alias("returned"))
            .withColumn("return_rate", F.col("returned") / F.col("scored")))


def drop_redelivered(alerts: DataFrame, columns: tuple[str, ...] = ("src_ip", "time")) -> DataFrame:
    """Each alert once: its first row with ``columns`` of its content, and how many exports delivered it.

    Rows are the same alert if their content is equal, they come from different
    files, and they hold the same place among the equal rows of their file.
    Content is compared by a 256-bit hash, so the wide text columns are not shuffled.
    """
    content = [c for c in alerts.columns if c not in ("row_ord", "source_file", "ingest_time")]
    exact = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
             "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    digest = F.sha2(F.to_json(F.struct(*content), exact), 256)
    rows = alerts.select("row_ord", "source_file", *columns, digest.alias("content"))
    place = F.row_number().over(Window.partitionBy("content", "source_file").orderBy("row_ord"))
    return (rows.withColumn("place", place).groupBy("content", "place")
            .agg(F.min("row_ord").alias("row_ord"), *[F.first(c).alias(c) for c in columns], F.count(F.lit(1)).alias("deliveries"))
            .select("row_ord", *columns, "deliveries"))


def block_effect(blacklist: DataFrame, export: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per blacklisted address: when it was blocked, its alerts before and since, and the last one.

    The block time is the earliest valid one on any of the address's export
    lines; without one the counts are null.
    """
    added = F.regexp_replace(F.substring_index("line", ",", -1), "^[\\s\"']+|[\\s\"']+$", "")
    timed = F.when(added.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), added)
    blocked = (blacklist_candidates(export).filter("valid").groupBy("ip")
               .agg(F.min(timed.try_cast("timestamp_ntz")).alias("blocked_at")))
    known = blacklist.select("ip").distinct().join(blocked, "ip", "left")
    since = F.col("time") >= F.col("blocked_at")
    counts = (alerts.filter(F.col("time").isNotNull()).join(known, F.col("src_ip") == F.col("ip"))
              .groupBy("ip").agg(F.count_if(~since).alias("before"), F.count_if(since).alias("after"), F.max("time").alias("last_alert")))

    def known_only(name: str):
        return F.when(F.col("blocked_at").isNotNull(), F.coalesce(name, F.lit(0)))

    return known.join(counts, "ip", "left").select(
        "ip", "blocked_at", known_only("before").alias("alerts_before"), known_only("after").alias("alerts_after"), "last_alert")


def sensor_gap(alerts: DataFrame, weeks: int = 4, least: int = 3) -> DataFrame:
    """Hours in which a sensor delivered nothing although it usually does.

    A sensor usually delivers in an hour if it did so in ``least`` of the same
    hours of the ``weeks`` weeks before. ``usual_alerts`` is their mean number of
    alerts: the larger, the likelier the export failed. The day of the latest
    export and later ones are left out, as they have not been exported yet.
    """
    open_day = constant(alerts.agg(F.to_date(F.max("ingest_time"))))
    active = (alerts.filter(F.col("sensor").isNotNull() & F.col("time").isNotNull())
              .groupBy("sensor", F.to_date("time").alias("day"), F.hour("time").alias("h")).agg(F.count(F.lit(1)).alias("n")))
    shifts = F.explode(F.array(*[F.lit(7 * i) for i in range(1, weeks + 1)]))
    expected = (active.select("sensor", "day", "h", "n", shifts.alias("later"))
                .groupBy("sensor", F.date_add("day", F.col("later")).alias("day"), "h")
                .agg(F.count(F.lit(1)).alias("weeks"), (F.sum("n") / weeks).alias("usual_alerts"))
                .filter((F.col("weeks") >= least) & (F.col("day") < open_day)))
    hour = F.col("day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("h"))
    return (expected.join(active, ["sensor", "day", "h"], "left_anti")
            .select("sensor", hour.alias("hour"), "weeks", "usual_alerts"))


def alert_volume_forecast(alerts: DataFrame) -> DataFrame:
    """Expected alerts in each hour of the day that the next export covers.

    Compared are the same weekdays before it that have any alert; a day without
    one is a missing export. ``expected`` is the median of their counts in the
    hour and ``highest`` the largest; both are null if there is no day to compare.
    """
    next_day = alerts.agg(F.to_date(F.max("ingest_time"))).first()[0]
    hours = alerts.sparkSession.range(24 if next_day else 0).select(F.lit(next_day).cast("date").alias("day"), F.col("id").cast("int").alias("hour"))
    ago = F.datediff(F.lit(next_day).cast("date"), F.to_date("time"))
    # Equal content has equal times, so whole days can be chosen before repeated deliveries are dropped.
    same_weekday = drop_redelivered(alerts.filter((ago > 0) & (ago % 7 == 0)), ("time",))
    counts = same_weekday.groupBy(F.to_date("time").alias("past"), F.hour("time").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    # One row per past day, with its count in each hour: a list of 24 numbers.
    per_day = counts.groupBy("past").agg(F.map_from_entries(F.collect_list(F.struct("hour", "n"))).alias("by_hour"))
    each_hour = per_day.select(F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.coalesce(F.try_element_at("by_hour", h), F.lit(0))))
                               .alias("hour", "n"))
    known = each_hour.groupBy("hour").agg(F.count(F.lit(1)).alias("weeks"), F.median("n").alias("expected"), F.max("n").alias("highest"))
    return hours.join(known, "hour", "left").select("day", "hour", F.coalesce("weeks", F.lit(0)).alias("weeks"), "expected", "highest")


def blocklist_changes(scores: DataFrame, runs: DataFrame) -> DataFrame:
    """Sources that entered or left the recommended blocklist from one run day to the next.

    A source is listed on a day if any of its scores of that day is recommended,
    by its flag or, where that is missing, by its tier. ``times_added`` says how
    often it had entered by then.
    """
    recommended = F.coalesce("is_recommended", F.col("recommendation").isin(rules.MONITOR_OR_HIGHER), F.lit(False))
    scored = scores.join(runs.select("execution_id", F.to_date("execution_time").alias("day")), "execution_id")
    # One row per calendar day with a run: numbered in one task, small enough to be sent to all.
    days = scored.select("day").distinct().withColumn("run_day", F.row_number().over(Window.orderBy("day")))
    listed = (scored.filter(recommended & F.col("source_ip").isNotNull()).select("day", "source_ip").distinct()
              .join(F.broadcast(days), "day"))
    own = Window.partitionBy("source_ip").orderBy("run_day")
    enters = F.coalesce(F.lag("run_day").over(own) != F.col("run_day") - 1, F.lit(True))
    leaves = F.coalesce(F.lead("run_day").over(own) != F.col("run_day") + 1, F.lit(True))
    turns = (listed.withColumn("enters", enters).withColumn("leaves", leaves)
             .withColumn("times_added", F.count_if("enters").over(own)))
    changes = F.array_compact(F.array(F.when(F.col("enters"), F.struct(F.col("run_day").alias("run_day"), F.lit("added").alias("change"))),
                                      F.when(F.col("leaves"), F.struct((F.col("run_day") + 1).alias("run_day"), F.lit("removed").alias("change")))))
    return (turns.select("source_ip", "times_added", F.inline(changes)).join(F.broadcast(days), "run_day")
            .select("day", "source_ip", "change", "times_added"))
