"""Mix sources to target weights along a training curriculum.

Every source has a weight that changes over the training run. The weight's
integral is the source's share of all words; the integral up to a moment is the
share that must have been served by then. A document's place in its source's
(random but fixed) order therefore tells when it is due: the moment at which
the source's cumulative demand reaches it. Sorting by that moment gives the
training order. All work is done with DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from bastion.llm.shared import WHITE_SPACE, cut_lineage

#: Weights of the sources in order of name, repeating, and how each one's weight changes:
#: from (1 - ramp) times the weight at the start of training to (1 + ramp) times at its end.
WEIGHTS = (5.0, 2.0, 1.0)
RAMPS = (-0.5, 0.0, 0.5)
#: Words of the mix, as a multiple of all words there are.
SHARE = 1.5
#: Times a document may be used at most.
EPOCHS = 2
#: Documents of one source that are put in order by one task, about.
BUCKET_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than white space; null has none."""
    # Each word shrinks, with the white space behind it, to one character.
    words = F.regexp_replace(F.ltrim(text, F.lit(WHITE_SPACE)), r"[^\x20\x09-\x0D]++[\x20\x09-\x0D]*+", "x")
    return F.coalesce(F.length(words), F.lit(0)).cast("long")


def _cycle(values: tuple[float, ...], place: Column) -> Column:
    return F.get(F.array(*map(F.lit, values)), (place % len(values)).cast("int"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   epochs: int = EPOCHS) -> DataFrame:
    """Words to take from each source, given one row per source (``source``, ``source_size``).

    ``share`` times all words are divided by weight. No source gives more than
    ``epochs`` times its words; what it cannot give is shared again by weight.
    Adds ``place`` (by name, null last), ``weight`` and ``target``.
    """
    every = Window.orderBy(F.col("source").asc_nulls_last())
    whole = Window.partitionBy()
    ranked = (sizes.withColumn("place", F.row_number().over(every) - 1)
              .withColumn("weight", _cycle(weights, F.col("place")))
              .withColumn("most", F.col("source_size") * float(epochs))
              .withColumn("total", F.sum("source_size").over(whole) * share)
              .withColumn("fills_at", F.col("most") / F.col("weight")))
    # Raise all sources together, each at the speed of its weight. A source is full once the
    # level reaches most / weight; it gets that far if the words needed until then are there.
    earlier = Window.orderBy("fills_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy("fills_at", "place").rowsBetween(0, Window.unboundedFollowing)
    needed = F.coalesce(F.sum("most").over(earlier), F.lit(0.0)) + F.col("fills_at") * F.sum("weight").over(later)
    full = ranked.withColumn("full", needed <= F.col("total"))
    left = F.col("total") - F.sum(F.when(F.col("full"), F.col("most")).otherwise(0.0)).over(whole)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("weight"))).over(whole)
    return (full.withColumn("target", F.when(F.col("full"), F.col("most")).otherwise(left * F.col("weight") / open_weight))
            .select("source", "source_size", "place", "weight", "target"))


def due(served: Column, ramp: Column) -> Column:
    """When a source has served the share ``served`` of its words: the inverse of t + ramp * (t * t - t)."""
    flat = 1 - ramp
    return F.when(served <= 0, 0.0).otherwise(F.least(
        F.lit(1.0), 2 * served / (flat + F.sqrt(flat * flat + 4 * ramp * served))))


def _named(docs: DataFrame) -> DataFrame:
    """``docs`` with ``__row``, a hash of id, text and source; rows that agree in them can stand for each other in a mix."""
    # A null leaves a hash as it is, so that a column is null has to be hashed too.
    row = F.xxhash64("doc_id", F.isnull("text"), "text", F.isnull("source"), "source")
    return docs.withColumn("__row", row)


def _numbered(named: DataFrame) -> DataFrame:
    """``named`` with ``__copy``, a number among rows of equal hash, so that both together tell any two rows apart."""
    return named.withColumn("__copy", F.row_number().over(Window.partitionBy("__row").orderBy("__row")))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, ramps: tuple[float, ...] = RAMPS,
             share: float = SHARE, epochs: int = EPOCHS) -> DataFrame:
    """How many words the mix takes from each document, and when in training.

    Returns, per row: doc_id, size (words), source_size, target (of its source), taken
    (words, repeats counted) and uses, one entry per time that the document is
    used: position (0 to 1) and words. The last document that a source gives is
    used in part, so that the source's words add up to its target. Null and
    empty texts have size 0 and are never used. Null is a source like any other.
    Rows without a doc_id and rows that repeat one are documents of their own;
    ``__row`` and ``__copy`` tell them apart. Reruns give the same plan.
    """
    sized = cut_lineage(_numbered(_named(docs).select("__row", "doc_id", "source", word_count(F.col("text")).alias("size"))))
    buckets = max(1, -(-sized.count() // BUCKET_ROWS))
    draw = F.xxhash64("__row", "__copy")
    placed = sized.withColumn("draw", draw).withColumn("bucket", F.pmod(F.shiftrightunsigned("draw", 20), F.lit(buckets)))
    parts = placed.groupBy("source", "bucket").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("source", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base"))
    targets = source_targets(placed.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, epochs)
    parts = parts.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    parts = parts.select(F.col("source").alias("part_source"), F.col("bucket").alias("part"), "base", "source_size", "target", "place")

    within = Window.partitionBy("source", "bucket").orderBy("draw", "__row", "__copy").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    joined = placed.join(parts, F.col("source").eqNullSafe(F.col("part_source")) & (F.col("bucket") == F.col("part")))
    goal = F.round("target").cast("long")

    def use(epoch: int) -> Column:
        start = F.col("base") + F.col("ahead") + epoch * F.col("source_size")
        return F.struct(due(start / goal, _cycle(ramps, F.col("place"))).alias("position"),
                        F.greatest(F.lit(0), F.least("size", goal - start)).alias("words"))

    uses = F.filter(F.array(*[use(epoch) for epoch in range(epochs)]), lambda u: u["words"] > 0)
    planned = joined.withColumn("uses", uses)
    taken = F.aggregate("uses", F.lit(0).cast("long"), lambda total, u: total + u["words"])
    return planned.select("__row", "__copy", "doc_id", "size", "source_size", "target", taken.alias("taken"), "uses")


def mix_plan_in_order(docs: DataFrame) -> DataFrame:
    """The plan for all documents, sorted by the first time each is used; unused ones come last."""
    first = F.get("uses", F.lit(0))["position"]
    return (plan_mix(docs).drop("__row", "__copy").withColumn("position", first)
            .orderBy(F.col("position").asc_nulls_last(), "doc_id"))


def training_order(docs: DataFrame) -> DataFrame:
    """The documents as training reads them: sorted by position, repeated as planned.

    Adds ``mix_position`` and ``mix_words``, the number of words to use (all, but
    for the last document of a source).
    """
    plan = plan_mix(docs).select("__row", "__copy", F.explode("uses").alias("__use"))
    joined = _numbered(_named(docs)).join(plan, ["__row", "__copy"])
    return (joined.select(*docs.columns, F.col("__use.position").alias("mix_position"),
                          F.col("__use.words").alias("mix_words"))
            .orderBy("mix_position", "doc_id"))
