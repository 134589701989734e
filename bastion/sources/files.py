"""Single files on whatever file system Spark uses for their path."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _located(spark: SparkSession, path: str):
    """The path as the file system knows it, and that file system."""
    located = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return located, located.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    located, system = _located(spark, path)
    return system.exists(located)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write one small UTF-8 text file, replacing an earlier one."""
    located, system = _located(spark, path)
    out = system.create(located, True)
    try:
        out.write(bytearray(text, "utf-8"))
    finally:
        out.close()
