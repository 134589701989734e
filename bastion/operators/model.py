"""A learned model of persistent attackers from leaderboard history.

Features are aggregates of the leaderboard table, labels come from volume
and repeat rules, and the model is an MLlib gradient-boosted tree
classifier. Because the labels are a rule over two features, held-out
accuracy only shows that the rule was learned back; it is reported as such.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bastion.functions import rules
from bastion.functions.scalars import with_constants
from bastion.functions.ordering import global_index
from bastion.session import computed_once

FEATURES = ["total_alerts", "runs", "avg_rank", "max_single", "threat_kinds", "risk_hits"]
MIN_SOURCES = 20
MIN_PER_CLASS = 2
#: Values that training tells apart in one feature, as many as the trees split between.
BINS = 32


def source_features(top_attackers: DataFrame) -> DataFrame:
    """Per source: total alerts, runs, mean rank (missing or 0 counts as 10), largest run, threat kinds."""
    rank = F.when(F.col("rank_in_execution").isNull() | (F.col("rank_in_execution") == 0), F.lit(10)) \
        .otherwise(F.col("rank_in_execution"))
    return (top_attackers.filter(F.col("source_ip").isNotNull()).groupBy("source_ip")
            .agg(F.sum("ip_count").alias("total_alerts"),
                 F.count_distinct("execution_id").alias("runs"),
                 F.avg(rank).alias("avg_rank"),
                 F.max("ip_count").alias("max_single"),
                 F.count_distinct("threat_type").alias("threat_kinds")))


def risk_keyword_feature(top_attackers: DataFrame) -> DataFrame:
    """Per source: how many risk keywords occur (ignoring case) in any of its threat types."""
    low = F.lower(F.col("threat_type"))
    hits = [F.max(F.when(low.contains(kw.lower()), 1).otherwise(0)) for kw in rules.MODEL_RISK_KEYWORDS]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return (top_attackers.filter(F.col("source_ip").isNotNull()).groupBy("source_ip")
            .agg(total.cast("int").alias("risk_hits")))


def weak_labels(features: DataFrame) -> DataFrame:
    """Persistent-attacker labels from volume and repeat rules, with a broader fallback rule."""
    primary = ((F.col("total_alerts") > 500) | (F.col("runs") >= 3)
               | ((F.col("total_alerts") > 200) & (F.col("runs") >= 2))).cast("int")
    fallback = ((F.col("total_alerts") > 200) | (F.col("runs") >= 2)).cast("int")
    both = features.withColumn("_p", primary).withColumn("_f", fallback)
    use = both.agg(((F.sum("_p") < 3) | (F.count_if(F.col("_p") == 0) == 0)).alias("_use_fallback"))
    return (with_constants(both, use)
            .select(*features.columns,
                    F.when(F.col("_use_fallback"), F.col("_f")).otherwise(F.col("_p")).alias("label"),
                    F.when(F.col("_use_fallback"), F.lit("fallback")).otherwise(F.lit("primary"))
                    .alias("rule")))


def check_training_size(labelled: DataFrame) -> dict:
    """Class sizes; raises when there are too few sources or too few of a class."""
    sizes = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
             .collect()}
    total = sum(sizes.values())
    if total < MIN_SOURCES or min(sizes.get(0, 0), sizes.get(1, 0)) < MIN_PER_CLASS:
        raise ValueError(f"too little data to train: {total} sources, classes {sizes}")
    return sizes


def stratified_split(labelled: DataFrame, test_share: float = 0.2, seed: int = 42,
                     max_folds: int = 5) -> DataFrame:
    """Train/test split keeping class shares, and cross-validation folds on the training part.

    Within each class, sources are ordered by a seeded hash; the first
    round(share * size) go to test. Training rows get folds round-robin in
    that order, so each fold holds each class as evenly as possible.
    """
    sizes = check_training_size(labelled)
    n_test = {c: int(round(test_share * n)) for c, n in sizes.items()}
    train_sizes = {c: sizes[c] - n_test[c] for c in sizes}
    folds = min(max_folds, min(train_sizes.values()))
    if folds < 2:
        raise ValueError("too little data for cross-validation folds")
    h = F.sha2(F.concat(F.col("source_ip"), F.lit(f"#{seed}")), 256)
    indexed = global_index(labelled.withColumn("_h", h), [F.col("label"), F.col("_h"),
                                                          F.col("source_ip")], "_idx")
    n0 = sizes.get(0, 0)
    within = F.when(F.col("label") == 0, F.col("_idx")).otherwise(F.col("_idx") - n0)
    limit = F.when(F.col("label") == 0, F.lit(n_test.get(0, 0))).otherwise(F.lit(n_test.get(1, 0)))
    split = F.when(within <= limit, F.lit("test")).otherwise(F.lit("train"))
    fold = F.when(split == "train", ((within - limit - 1) % folds).cast("int"))
    return indexed.select(*labelled.columns, split.alias("split"), fold.alias("fold")).drop("_h")


def labelled_features(top_attackers: DataFrame) -> DataFrame:
    feats = source_features(top_attackers).join(risk_keyword_feature(top_attackers), "source_ip")
    return weak_labels(feats)


def weighted_rows(split: DataFrame) -> DataFrame:
    """The labelled sources with equal ones joined into one row, whose ``weight`` tells how many they are.

    Each feature is first lowered to the next of ``BINS`` quantiles of the
    training part, so the rows to train on stay few however many sources there are.
    """
    shares = [i / BINS for i in range(BINS + 1)]
    edges = split.filter(F.col("split") == "train").approxQuantile(FEATURES, shares, 1 / (4 * BINS))

    def lowered(name: str, values: list[float]):
        steps = F.array(*[F.lit(float(v)) for v in sorted(set(values))])
        below = F.array_max(F.filter(steps, lambda v: v <= F.col(name)))
        return F.coalesce(below, F.get(steps, F.lit(0))).alias(name)

    return (split.select(*[lowered(name, values) for name, values in zip(FEATURES, edges)],
                         F.col("label").cast("double").alias("label"), "split", "fold")
            .groupBy(*FEATURES, "label", "split", "fold").agg(F.count(F.lit(1)).cast("double").alias("weight")))


def _classifier(seed: int = 42) -> GBTClassifier:
    return GBTClassifier(featuresCol="features", labelCol="label", weightCol="weight", maxIter=80, maxDepth=5,
                         stepSize=0.05, seed=seed)


def _accuracy(model, df: DataFrame) -> float:
    right = F.when(F.col("prediction") == F.col("label"), F.col("weight")).otherwise(0.0)
    row = model.transform(df).agg((F.sum(right) / F.sum("weight")).alias("acc")).first()
    return float(row["acc"]) if row["acc"] is not None else 0.0


def train_threat_model(split: DataFrame, model_dir: str | None = None, parallelism: int = 4):
    """Fit boosted trees on the training part; returns (metrics, importances, model).

    Metrics are test accuracy, the mean and twice the standard deviation of
    the fold accuracies, and the train and test sizes. Sources that look alike
    are trained on as one row with a weight (see ``weighted_rows``).
    """
    spark = split.sparkSession
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    data = computed_once(assembler.transform(weighted_rows(split)).select("label", "split", "fold", "weight", "features"))
    train = data.filter(F.col("split") == "train")
    test = data.filter(F.col("split") == "test")
    folds = sorted(r["fold"] for r in train.select("fold").distinct().collect())

    def fold_accuracy(f):
        fm = _classifier().fit(train.filter(F.col("fold") != f))
        return _accuracy(fm, train.filter(F.col("fold") == f))

    # The fold fits are independent Spark jobs; submitting them from several
    # threads lets the scheduler run them side by side (as CrossValidator's
    # parallelism does), alongside the final fit.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        pending = [pool.submit(fold_accuracy, f) for f in folds]
        model = _classifier().fit(train)
        test_acc = _accuracy(model, test)
        accs = [p.result() for p in pending]
    mean = sum(accs) / len(accs)
    std = (sum((a - mean) ** 2 for a in accs) / len(accs)) ** 0.5
    sizes = {r["split"]: r["n"] for r in data.groupBy("split").agg(F.sum("weight").alias("n")).collect()}
    if model_dir:
        model.write().overwrite().save(model_dir)
    metrics = spark.createDataFrame(
        [("test_accuracy", float(test_acc)), ("cv_mean", float(mean)), ("cv_two_std", float(2 * std)),
         ("n_train", sizes.get("train", 0.0)), ("n_test", sizes.get("test", 0.0))], "metric string, value double")
    imp = model.featureImportances.toArray().tolist()
    importances = spark.createDataFrame(
        sorted(zip(FEATURES, [float(x) for x in imp]), key=lambda t: -t[1]),
        "feature string, importance double")
    return metrics, importances, model
