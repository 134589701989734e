"""URL rules by the thousand. All addresses are made up."""

from pyspark.sql import functions as F

from bastion.llm import urls


def test_long_lists_stay_exact_and_small(spark):
    keys = spark.range(60_000).select(F.concat(F.col("id").cast("string"), F.lit(".example/")).alias("key"))
    listed = keys.filter(F.crc32("key") % 3 == 0)
    cascade = urls.Cascade(listed, keys)
    assert keys.filter(cascade.holds(F.col("key")) != (F.crc32("key") % 3 == 0)).count() == 0
    assert sum(len(level.bits) for level in cascade.levels) < 2 * listed.count()
