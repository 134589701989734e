"""Alert exports stored as a table of workbooks: one row per file, with its bytes.

The rows below each workbook's header are read in the task that holds the file
(a workbook cannot be split). Header names are then bound to alert columns by a
table of known aliases.
"""

from __future__ import annotations

import re
import zipfile
import zlib
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bastion.sources.workbooks import AF_SKIP_ROWS, SIP_SKIP_ROWS, workbook_rows

SIP_NAME = re.compile(r"SIP-report-KsearchLog-([0-9]{10}|[0-9]{14})\.xlsx")
ROWS = "file_no long, sheet_row int, source_file string, dialect string, headers array<string>, cells array<string>"
ALERT_COLUMNS = ["time", "description", "log_type", "threat_type", "threat_subtype", "src_ip", "src_port", "dst_ip",
                 "dst_port", "url", "severity", "status_code", "data_source", "attack_result", "hit_whitelist", "xff",
                 "packet"]
REQUIRED = ["threat_type", "src_ip"]
#: What reading a damaged or cut-off workbook raises.
DAMAGE = (zipfile.BadZipFile, zlib.error, ElementTree.ParseError, KeyError, ValueError, EOFError, TypeError, IndexError)
#: Rows sent on at once.
BATCH = 5_000


def _sheet_alerts(file_no: int, name: str, content: bytes) -> Iterator[tuple]:
    """The rows below the header of one workbook that have a value under some header."""
    dialect = "SIP" if SIP_NAME.fullmatch(name.rsplit("/", 1)[-1]) else "AF"
    above = SIP_SKIP_ROWS if dialect == "SIP" else AF_SKIP_ROWS
    places, headers = [], []
    for sheet_row, values in workbook_rows(content, above):
        if sheet_row == above + 1:
            places = [i for i, v in enumerate(values) if v and v.strip()]
            headers = [values[i].strip() for i in places]
            continue
        cells = [(values[i] or None) if i < len(values) else None for i in places]
        if any(cell is not None for cell in cells):
            yield file_no, sheet_row, name, dialect, headers, cells


def scan_exports(workbooks: DataFrame) -> DataFrame:
    """One row per alert row of every workbook, with the headers and the cells below them.

    The header stands in sheet row 12, or 8 for exports of the log platform. A
    workbook without such rows gives none, and so does a damaged one, of which
    no part is taken; ``failed_exports`` names both.
    """
    names = [field.split()[0] for field in ROWS.split(", ")]
    texts = pa.list_(pa.string())
    types = [pa.int64(), pa.int32(), pa.string(), pa.string(), texts, texts]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def packed(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names=names)

        for batch in batches:
            held = []
            for file_no, name, content in zip(*(column.to_pylist() for column in batch.columns)):
                try:
                    rows = list(_sheet_alerts(file_no, name, content))
                except DAMAGE:
                    continue
                for row in rows:
                    held.append(row)
                    if len(held) == BATCH:
                        yield packed(held)
                        held = []
            yield packed(held)

    return workbooks.select("file_no", "file_name", "content").mapInArrow(scan, ROWS)


def bind_headers(headers: list[str], aliases: dict[str, list[str]]) -> list[int | None]:
    """The place of each field's header: an exact alias first, then any free header that contains an alias."""
    found = {field: next((headers.index(a) for a in names if a in headers), None) for field, names in aliases.items()}
    for field, names in aliases.items():
        if found[field] is None:
            free = [i for i in range(len(headers)) if i not in found.values()]
            found[field] = next((i for i in free if any(a.lower() in headers[i].lower() for a in names)), None)
    return [found.get(field) for field in ALERT_COLUMNS]


def conform_exports(rows: DataFrame, header_aliases: DataFrame) -> DataFrame:
    """Typed alerts from scanned workbook rows.

    Impossible times and ports that are not whole numbers become null. Rows of
    workbooks without a threat type or a source address are left out (see
    ``failed_exports``). The alias table has a few rows per field.
    """
    aliases: dict[str, list[str]] = {}
    for row in header_aliases.orderBy("alias_no").collect():
        aliases.setdefault(row["field"], []).append(row["alias"])

    @F.arrow_udf("array<int>")
    def bound(headers: pa.Array) -> pa.Array:
        known: dict[tuple, list] = {}
        lists = [tuple(h) for h in headers.to_pylist()]
        for h in set(lists):
            known[h] = bind_headers(list(h), aliases)
        return pa.array([known[h] for h in lists], pa.list_(pa.int32()))

    at = {name: F.get("places", F.lit(i)) for i, name in enumerate(ALERT_COLUMNS)}
    cell = {name: F.get("cells", at[name]) for name in ALERT_COLUMNS}
    text = F.translate(F.trim(cell["time"]), "/", "-")
    cell["time"] = F.when(text.rlike(r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d$"), text).try_cast("timestamp_ntz")
    for port in ("src_port", "dst_port"):
        cell[port] = F.when(F.trim(cell[port]).rlike("^[0-9]+$"), F.trim(cell[port])).try_cast("int")
    bound_rows = rows.withColumn("places", bound("headers"))
    for name in REQUIRED:
        bound_rows = bound_rows.filter(at[name].isNotNull())
    return bound_rows.select("file_no", "sheet_row", *[cell[name].alias(name) for name in ALERT_COLUMNS])


def failed_exports(workbooks: DataFrame, alerts: DataFrame) -> DataFrame:
    """Workbooks that gave no alert: empty and damaged ones, and those without a required column."""
    return workbooks.select("file_no", "file_name").join(alerts.select("file_no").distinct(), "file_no", "left_anti")
