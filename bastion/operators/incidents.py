"""Attacks as incidents: episodes of one source, and sources that got into a server."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bastion.functions import rules
from bastion.operators.profile import outcome_class
from bastion.operators.scoring import score_stage
from bastion.operators.trends import drop_redelivered
from bastion.session import computed_once

#: Seconds without an alert after which a source's next one starts a new episode.
PAUSE_SECONDS = 30 * 60


def _succeeded():
    return F.coalesce(outcome_class() == rules.OUTCOME_SUCCESS, F.lit(False))


def attack_episodes(alerts: DataFrame, pause: int = PAUSE_SECONDS) -> DataFrame:
    """Each source's alerts joined into episodes: its times, targets, stages, and whether it succeeded.

    Alerts delivered more than once count once. Pauses are found within each
    day of a source and then between its days, so the alerts of a very busy
    source are ordered day by day in separate tasks.
    """
    once = drop_redelivered(alerts.filter(F.col("src_ip").isNotNull() & F.col("time").isNotNull()),
                            ("src_ip", "time", "dst_ip", "threat_type", "attack_result"))
    rows = computed_once(once.select("src_ip", "time", "dst_ip", score_stage().alias("stage"), _succeeded().alias("success"),
                                     F.to_date("time").alias("day")))

    def pauses(earlier, later):
        return F.timestamp_diff("MICROSECOND", earlier, later) > pause * 1_000_000

    in_day = Window.partitionBy("src_ip", "day").orderBy("time")
    timed = rows.withColumn("starts", F.coalesce(pauses(F.lag("time").over(in_day), F.col("time")), F.lit(False)))
    over_days = Window.partitionBy("src_ip").orderBy("day")
    days = (timed.groupBy("src_ip", "day").agg(F.min("time").alias("first"), F.max("time").alias("last"), F.count_if("starts").alias("later_starts"))
            .withColumn("opens", F.coalesce(pauses(F.lag("last").over(over_days), F.col("first")), F.lit(True)).cast("int"))
            .withColumn("before", F.sum(F.col("opens") + F.col("later_starts")).over(over_days) - F.col("later_starts")))
    numbered = (timed.withColumn("nth", F.count_if("starts").over(in_day)).join(days.select("src_ip", "day", "before"), ["src_ip", "day"])
                .withColumn("episode", F.col("before") + F.col("nth")))
    return (numbered.groupBy("src_ip", "episode")
            .agg(F.min("time").alias("started"), F.max("time").alias("ended"), F.count(F.lit(1)).alias("alerts"),
                 F.count_distinct("dst_ip").alias("servers"), F.array_sort(F.collect_set("stage")).alias("stages"),
                 F.max("success").alias("succeeded"))
            .drop("episode"))


def intrusions(alerts: DataFrame, allowlist: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Every source that succeeded against a server: its attempts before, its alerts after, and whether it is blocked.

    Allowlisted sources are authorised tests and left out; alerts delivered more
    than once count once. Without a time of success the counts around it are null.
    """
    tested = allowlist.select(F.col("ip").alias("src_ip"))
    once = drop_redelivered(alerts.filter(F.col("src_ip").isNotNull()).join(tested, "src_ip", "left_anti").select(alerts.columns),
                            ("src_ip", "dst_ip", "time", "attack_result"))
    rows = computed_once(once.select("dst_ip", "src_ip", "time", _succeeded().alias("success")))
    pair = ["dst_ip", "src_ip"]
    found = rows.filter("success").groupBy(pair).agg(F.count(F.lit(1)).alias("successes"), F.min("time").alias("first_success"))
    around = (rows.join(found.select(*pair, "first_success"), pair).groupBy(pair)
              .agg(F.count_if(F.col("time") < F.col("first_success")).alias("before"), F.count_if(F.col("time") > F.col("first_success")).alias("after")))
    blocked = blacklist.select(F.col("ip").alias("src_ip"), F.lit(True).alias("blocked")).distinct()
    timed = F.col("first_success").isNotNull()
    return (found.join(around, pair).join(blocked, "src_ip", "left")
            .select("dst_ip", "src_ip", "successes", "first_success", F.when(timed, F.col("before")).alias("attempts_before"),
                    F.when(timed, F.col("after")).alias("alerts_after"), F.coalesce("blocked", F.lit(False)).alias("blocked")))
