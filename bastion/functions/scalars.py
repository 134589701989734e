"""Global one-row aggregates used as constants of a larger query.

A total, a maximum, a run's cutoff or the next free id is one row. It is
computed first, as its own small job, and enters the larger query as a
literal: every task sees the same constant, no join attaches it to each
row, and filters on it reach the Parquet scan like any literal filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def constants(one_row: DataFrame) -> dict[str, Column]:
    """Every column of a one-row aggregate as a typed literal (null when it has no row)."""
    row = one_row.first()
    return {f.name: F.lit(None if row is None else row[f.name]).cast(f.dataType)
            for f in one_row.schema.fields}


def constant(one_row: DataFrame, column: str | None = None) -> Column:
    """One column of a one-row aggregate as a typed literal."""
    name = column or one_row.columns[0]
    return constants(one_row.select(name))[name]


def with_constants(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """``df`` with the columns of a one-row aggregate appended to every row."""
    return df.select("*", *[value.alias(name) for name, value in constants(one_row).items()])


def combine_rows(parts: list[DataFrame]) -> DataFrame:
    """One row holding the columns of several one-row aggregates.

    The parts are stacked (each fills only its own columns) and folded by
    one global aggregate over those few rows, so nested values stay in Spark.
    """
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    columns = [c for part in parts for c in part.columns]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in columns])
