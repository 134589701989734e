"""Which sources will attack again within a week, learned from the days of earlier runs.

The history before a day is looked at from the end of each of its weeks: how
often a source had attacked lately, how long it had been quiet, and whether it
attacked in the week that followed. Sources that looked alike
share a cell, and a cell's share of returns is the chance of a source that
looks so today. Cells hold whole counts, so the same history always gives
exactly the same chances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bastion.functions.scalars import constant
from bastion.functions.text import strip
from bastion.session import computed_once

WEEK = 7
#: Days before a look that count for it, and weeks of silence after which a source no longer looks different.
LATELY = 84
LONG_QUIET_WEEKS = 4
#: How often a source attacks is told in days per this many.
MONTH = 28
#: Looks that the chance of all similar sources counts for beside a cell's own.
PRIOR_LOOKS = 10.0


def attack_days(observations: DataFrame, executions: DataFrame) -> DataFrame:
    """The distinct days (``source_ip``, ``day``) on which a recorded run observed a source; unnamed sources are left out."""
    runs = executions.select("execution_id", F.to_date("execution_time").alias("day")).distinct()
    seen = observations.filter(strip("source_ip") != "").select("execution_id", "source_ip")
    return seen.join(runs, "execution_id").select("source_ip", "day").distinct()


def _look(ago: Column, weeks: Column) -> Column:
    """What was known of a source ``weeks`` weeks ago: on how many days a month it attacked, and how long it had been quiet.

    ``ago`` holds, for each day of attack, how many days ago it was. Days a
    month are taken over the time since the first attack known, and a week more.
    """
    start = weeks * WEEK
    known = F.filter(ago, lambda a: a >= start)
    span = F.least(F.array_max(known) - start + WEEK, F.lit(LATELY))
    often = F.floor(F.size(F.filter(known, lambda a: a < start + LATELY)) * MONTH / span)
    quiet = F.floor((F.array_min(known) - start) / WEEK)
    return F.struct(often.cast("int").alias("often"), F.least(quiet, F.lit(LONG_QUIET_WEEKS)).cast("int").alias("quiet"))


def _chances(looks: DataFrame) -> DataFrame:
    """Per look, the share of sources that returned, drawn towards that of sources that attack as often.

    ``looks`` has ``often``, ``quiet`` and ``back``, null where it is not known
    yet; such looks get a chance but do not count. The chance is null if none
    counts. The result has at most ``MONTH + 1`` times ``LONG_QUIET_WEEKS + 1``
    rows, whatever the history.
    """
    cells = looks.groupBy("often", "quiet").agg(F.count("back").alias("n"), F.count_if("back").alias("r"))

    def drawn(n: Column, r: Column, prior: Column | float) -> Column:
        return (r + PRIOR_LOOKS * prior) / (n + PRIOR_LOOKS)

    def share(over, prior: Column | float) -> Column:
        return drawn(F.sum("n").over(over), F.sum("r").over(over), prior)

    whole = Window.partitionBy()
    # The chances of sources that attack nearly as often are close, and frequent attackers are rare.
    near = Window.orderBy("often").rangeBetween(-1, 1)
    chance = drawn(F.col("n"), F.col("r"), share(near, share(whole, 0.5)))
    return cells.select("often", "quiet", F.when(F.sum("n").over(whole) > 0, chance).alias("probability"))


def return_forecast(days: DataFrame, as_of: Column) -> DataFrame:
    """Per source that attacked by ``as_of``, the chance that it attacks within the week after.

    Only attacks up to ``as_of`` are used, so what happens later never changes
    the result. The chance is null while no attack is a week old, as nothing can
    be learned then. A source's days are held together: one number for each day.
    """
    known = computed_once(days.filter(F.col("day") <= as_of).groupBy("source_ip")
                          .agg(F.collect_set(F.date_diff(as_of, "day")).alias("ago")))
    ago, week = F.col("ago"), F.col("week")
    # Week 0 is the one to come; the others have shown who returned.
    looked_at = known.select("ago", F.explode(F.sequence(F.lit(0), F.floor(F.array_max(ago) / WEEK).cast("int"))).alias("week"))
    back = F.when(week > 0, F.exists(ago, lambda a: (a < week * WEEK) & (a >= (week - 1) * WEEK)))
    chances = _chances(looked_at.select(_look(ago, week).alias("look"), back.alias("back")).select("look.*", "back"))
    now = known.select("source_ip", _look(ago, F.lit(0)).alias("look")).select("source_ip", "look.*")
    # A few hundred looks at most.
    return now.join(F.broadcast(chances), ["often", "quiet"]).select("source_ip", "probability")


def returning_attackers(observations: DataFrame, executions: DataFrame) -> DataFrame:
    """The forecast as of the latest run day, and as of a week before it together with what came true.

    Returns as_of, source_ip, probability and returned (null for the latest day).
    """
    days = computed_once(attack_days(observations, executions))
    latest = constant(executions.agg(F.to_date(F.max("execution_time"))))
    earlier = F.date_sub(latest, WEEK)
    came = days.filter(F.col("day") > earlier).select("source_ip", F.lit(True).alias("came")).distinct()
    checked = (return_forecast(days, earlier).join(came, "source_ip", "left")
               .select(earlier.alias("as_of"), "source_ip", "probability", F.coalesce("came", F.lit(False)).alias("returned")))
    return checked.unionByName(return_forecast(days, latest).select(
        latest.alias("as_of"), "source_ip", "probability", F.lit(None).cast("boolean").alias("returned")))
