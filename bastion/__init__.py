"""Security-alert analytics on Spark.

Reads firewall and log-platform alert exports, sets aside allowlisted and
already blocked addresses, profiles the attacks, scores every source on its
current behaviour and its history, and produces ranked block
recommendations with the evidence behind them.

Every operator is a function from DataFrames to a DataFrame; the jobs in
``bastion.plans.jobs`` wire them to tables stored as Parquet in one folder.
"""

__all__ = ["session"]
