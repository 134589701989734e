"""Session settings and the shared work folder jobs write into."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster deployment should carry; local builds use the same.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.exchange.reuse": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "bastion") -> SparkSession:
    """A local session for tests and small runs (UI off, AQE on)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    A cluster names this folder; it is only chosen here when it is unset,
    which happens in local runs and tests.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="bastion-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def computed_once(df: DataFrame) -> DataFrame:
    """``df`` computed now and kept in the shared checkpoint folder, for plans that read it several times."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one job's output, under the shared checkpoint folder.

    ``bastion.work.dir`` overrides the root. Each call gets its own folder,
    so jobs never write over each other's files.
    """
    root = spark.conf.get("bastion.work.dir", None) or ensure_checkpoint_dir(spark)
    root = root.rstrip("/")
    if root.startswith("file:"):
        root = root[len("file:"):]
    path = f"{root}/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
