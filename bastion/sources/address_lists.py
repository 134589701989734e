"""Address lists: the firewall blacklist export and the allowlist file.

Both arrive as raw text lines, one row per line. Parsing stays in column
expressions; the lists are deduplicated by an aggregate that keeps the
first line, so no ordering is needed beyond the line numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from bastion.functions import rules
from bastion.functions.text import is_dotted_quad, strip

ADDRESS_LIST_SCHEMA = StructType([StructField("ip", StringType()),
                                  StructField("reason", StringType())])


def _strip_quotes(c):
    """Trim, drop double quotes and apostrophes at either end, trim again."""
    return strip(F.regexp_replace(strip(c), r"^[\"']+|[\"']+$", ""))


def blacklist_candidates(export_lines: DataFrame) -> DataFrame:
    """Each export line with its cleaned first field and whether it is a valid address."""
    first = F.substring_index(F.col("line"), ",", 1)
    cleaned = _strip_quotes(first)
    return export_lines.select(
        "export_file", "line_no", "line",
        cleaned.alias("ip"),
        is_dotted_quad(cleaned).alias("valid"))


def blacklist_scan(export_lines: DataFrame) -> DataFrame:
    """Distinct valid IPv4 addresses of the blacklist export, with the blacklist reason.

    Both quoting styles of the export are read; headers, domains, blanks and
    bad octets fail the address check. Repeats give one row.
    """
    return (blacklist_candidates(export_lines)
            .filter("valid")
            .select("ip").distinct()
            .withColumn("reason", F.lit(rules.BLACKLIST_REASON)))


def blacklist_rejects(export_lines: DataFrame) -> DataFrame:
    """One row: the number of non-empty lines that gave no address."""
    cand = blacklist_candidates(export_lines)
    return cand.agg(F.count_if(~F.col("valid") & (strip("line") != "")).alias("rejected"))


def read_blacklist_lines(spark: SparkSession, path: str) -> DataFrame:
    """The export's lines, or an empty table when the export is missing."""
    from pyspark.errors import AnalysisException
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        schema = "line_id bigint, export_file string, line_no int, line string"
        return spark.createDataFrame([], schema)


def blocked_export_scan(export_lines: DataFrame) -> DataFrame:
    """Addresses really blocked on the firewall, read from the quoted-line form.

    Lines 1 and 2 of each export are headers. A line counts when, after one
    leading double quote is removed, it starts with an apostrophe and holds
    '","'; the address lies between them and must pass the address check.
    """
    body = F.regexp_replace(F.col("line"), '^"', "")
    field = F.substring_index(F.substring(body, 2, 1 << 30), '","', 1)
    cleaned = F.regexp_replace(field, r"^[\"']+|[\"']+$", "")
    return (export_lines
            .filter((F.col("line_no") > 2) & body.startswith("'") & body.contains('","'))
            .select(cleaned.alias("ip"))
            .filter(is_dotted_quad("ip"))
            .distinct())


def allowlist_scan(allow_lines: DataFrame) -> DataFrame:
    """Allowlist entries, one per address.

    Accepts 'ip,reason' lines (split at the first comma) and bare addresses;
    blanks and '#' comments are skipped. Entries are not validated: they are
    matched exactly as written. A repeated address keeps its first reason.
    """
    line = strip("line")
    has_comma = line.contains(",")
    ip = F.when(has_comma, strip(F.substring_index(line, ",", 1))).otherwise(line)
    rest = F.when(has_comma, strip(F.expr("substring(line, instr(line, ',') + 1)")))
    reason = F.when(rest != "", rest)
    entries = (allow_lines
               .filter((line != "") & ~line.startswith("#"))
               .select("line_no", ip.alias("ip"), reason.alias("reason")))
    return (entries.groupBy("ip")
            .agg(F.min_by("reason", "line_no").alias("reason")))
