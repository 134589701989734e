"""Reading the stored tables.

Every table lives as ``<folder>/<name>.parquet``. Readers never select
columns eagerly: each operator projects what it needs, so Catalyst prunes the
Parquet scan to those columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ALERTS = "alert_log"
BLACKLIST_EXPORT = "blacklist_export"
ALLOWLIST_LINES = "allowlist_lines"
EXECUTIONS = "executions"
TOP_ATTACKERS = "top_attackers"
IP_OBSERVATIONS = "ip_observations"
IP_SCORES = "ip_scores"
ADVICE_EXPORT = "advice_export"
ACTOR_VERDICTS = "actor_verdicts"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy access to the tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.dir, name)
