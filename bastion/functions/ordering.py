"""Global order without a single-partition window.

A window with no partition key moves every row into one task. These helpers
range-partition by the sort key instead (the range partitioner samples the
keys, so partitions come out balanced), number rows inside each range, and
add each range's offset from a table that has one row per partition.

The range boundaries are sampled anew each time Spark runs the partitioning, so
the ranged rows are written once to the shared checkpoint folder; the numbers
inside the ranges and the ranges' sizes are both taken from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bastion.session import ensure_checkpoint_dir

# monotonically_increasing_id() keeps the partition above this bit and the row below it.
_ROW_BITS = 33


def range_partitioned(df: DataFrame, order_cols, num_partitions: int | None = None) -> DataFrame:
    """Rows in total order with their range ``_pid`` and their place ``_local`` (from 1) in it.

    ``order_cols`` must make the order total (add a unique tie-breaker), so
    that even a value shared by many rows can be split across ranges.
    """
    n = num_partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(df.sparkSession)
    ranged = (df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_at", F.monotonically_increasing_id()).checkpoint())
    return (ranged.withColumn("_pid", F.shiftright("_at", _ROW_BITS))
            .withColumn("_local", F.col("_at").bitwiseAND(F.lit((1 << _ROW_BITS) - 1)) + 1).drop("_at"))


def global_index(df: DataFrame, order_cols, index_col: str = "idx",
                 num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the total order ``order_cols``."""
    ranged = range_partitioned(df, order_cols, num_partitions)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range partition: a bounded table, numbered in one task.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0))
                           .alias("_offset"))
    return (ranged.join(F.broadcast(offsets), "_pid")
            .withColumn(index_col, (F.col("_offset") + F.col("_local")).cast("bigint"))
            .drop("_pid", "_local", "_offset"))


def consecutive_gaps(times: DataFrame, time_col: str, tie_col: str,
                     num_partitions: int | None = None) -> DataFrame:
    """Gaps in microseconds between consecutive rows in time order, one row per gap.

    Gaps inside a range come from ``lag``; the gap across each range
    boundary comes from the ranges' first and last times.
    """
    order = [F.col(time_col), F.col(tie_col)]
    ranged = range_partitioned(times.select(time_col, tie_col), order, num_partitions)
    w = Window.partitionBy("_pid").orderBy("_local")
    micros = F.timestamp_diff("MICROSECOND", F.lag(time_col).over(w), F.col(time_col))
    inner = ranged.select(micros.alias("gap_us")).filter(F.col("gap_us").isNotNull())
    bounds = ranged.groupBy("_pid").agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi"))
    # One row per range partition: a bounded table, ordered in one task.
    prev_hi = F.lag("hi").over(Window.orderBy("_pid"))
    across = (bounds.select(F.timestamp_diff("MICROSECOND", prev_hi, F.col("lo")).alias("gap_us"))
              .filter(F.col("gap_us").isNotNull()))
    return inner.unionByName(across)
