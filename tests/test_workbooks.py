"""Reading raw .xlsx exports and resolving their header aliases.

The workbooks are built here with zipfile; their alert rows are made up.
"""

from __future__ import annotations

import datetime as dt
import zipfile
from xml.sax.saxutils import escape

from bastion.sources import exports

MAIN = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _col(i: int) -> str:
    name = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        name = chr(65 + r) + name
    return name


def write_xlsx(path: str, rows: list[list]) -> None:
    """A one-sheet workbook; strings go to the shared table, except those starting with '!'
    (inline), numbers stay numbers and None leaves the cell out."""
    shared, xml_rows = [], []
    for r, values in enumerate(rows, start=1):
        cells = []
        for c, v in enumerate(values):
            ref = f"{_col(c)}{r}"
            if v is None:
                continue
            if isinstance(v, (int, float)):
                cells.append(f'<c r="{ref}"><v>{v}</v></c>')
            elif v.startswith("!"):
                cells.append(f'<c r="{ref}" t="inlineStr"><is><t>{escape(v[1:])}</t></is></c>')
            else:
                shared.append(v)
                cells.append(f'<c r="{ref}" t="s"><v>{len(shared) - 1}</v></c>')
        if cells:
            xml_rows.append(f'<row r="{r}">{"".join(cells)}</row>')
    sheet = f'<worksheet xmlns="{MAIN}"><sheetData>{"".join(xml_rows)}</sheetData></worksheet>'
    sst = f'<sst xmlns="{MAIN}">' + "".join(f"<si><t>{escape(s)}</t></si>" for s in shared) + "</sst>"
    workbook = (f'<workbook xmlns="{MAIN}" xmlns:r="{REL}"><sheets>'
                '<sheet name="data" sheetId="1" r:id="rId1"/></sheets></workbook>')
    rels = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="worksheet" Target="worksheets/sheet1.xml"/></Relationships>')
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", workbook)
        z.writestr("xl/_rels/workbook.xml.rels", rels)
        z.writestr("xl/worksheets/sheet1.xml", sheet)
        z.writestr("xl/sharedStrings.xml", sst)


ALIASES = {"time": ["时间", "Time"], "threat_type": ["威胁类型", "Attack Type", "threat_type"], "src_ip": ["源IP", "Source IP", "Src IP"],
           "src_port": ["源端口"], "dst_port": ["目的端口"], "url": ["请求URL", "Request URL"], "severity": ["严重等级"]}


def alerts_of(spark, folder) -> tuple:
    """The alerts of all workbooks in a folder by source address, and the names of those that gave none."""
    rows = [(i, p.name, p.read_bytes()) for i, p in enumerate(sorted(folder.glob("*.xlsx")))]
    books = spark.createDataFrame(rows, "file_no long, file_name string, content binary")
    known = spark.createDataFrame([(i, f, a) for i, (f, a) in enumerate((f, a) for f, names in ALIASES.items() for a in names)],
                                  "alias_no long, field string, alias string")
    alerts = exports.conform_exports(exports.scan_exports(books), known)
    return {r["src_ip"]: r for r in alerts.collect()}, sorted(r["file_name"] for r in exports.failed_exports(books, alerts).collect())


def test_dialects_skip_their_preamble_and_resolve_aliases(spark, tmp_path):
    af_rows = [["report title"]] + [[None]] * 10 + [
        ["时间", "威胁类型", "源IP", "源端口", "目的IP", "目的端口", "请求URL", "严重等级"],
        ["2026-03-01 10:00:00", "SQL注入", "203.0.113.10", "5555", "10.0.0.5", 80, "/a?id=1", "高危"],
        ["2026/03/01 12:00:00", "扫描", "!198.51.100.23", "bad", "10.0.0.6", "443", None, "低危"],
        [None, None, None],
    ]
    sip_rows = [["title"]] + [[None]] * 6 + [
        ["Time", "Attack Type", "Source IP", "Request URL"],
        ["not a time", "XSS", "192.0.2.7", "/x"],
    ]
    write_xlsx(str(tmp_path / "AF-report-20260302083000.xlsx"), af_rows)
    write_xlsx(str(tmp_path / "SIP-report-KsearchLog-2026030208.xlsx"), sip_rows)
    write_xlsx(str(tmp_path / "exact.xlsx"), [[None]] * 11 + [
        ["EVENT TIME (local)", "attacker Source IP addr", "源IP", "Attack Type x"], ["2026-03-01 10:00:00", "192.0.2.1", "192.0.2.2", "XSS"]])
    alerts, failed = alerts_of(spark, tmp_path)
    assert len(alerts) == 4 and not failed
    first = alerts["203.0.113.10"]
    assert first.time == dt.datetime(2026, 3, 1, 10, 0)
    assert (first.threat_type, first.src_port, first.dst_port, first.url, first.severity) == ("SQL注入", 5555, 80, "/a?id=1", "高危")
    second = alerts["198.51.100.23"]
    assert second.time == dt.datetime(2026, 3, 1, 12, 0) and second.src_port is None and second.url is None
    sip = alerts["192.0.2.7"]
    assert (sip.time, sip.threat_type, sip.url, sip.sheet_row) == (None, "XSS", "/x", 9)
    assert alerts["192.0.2.2"].threat_type == "XSS"  # the exact header beats a containing one


def test_damaged_and_incomplete_workbooks_are_reported(spark, tmp_path):
    head = [["时间", "威胁类型", "源IP"], ["2026-03-01 10:00:00", "扫描", "192.0.2.9"]]
    write_xlsx(str(tmp_path / "good.xlsx"), [[None]] * 11 + head)
    write_xlsx(str(tmp_path / "SIP-report-KsearchLog-2026030308.xlsx"), [[None]] * 7 + [["Attack Type", "目的IP"], ["扫描", "10.0.0.1"]])
    content = (tmp_path / "good.xlsx").read_bytes()
    (tmp_path / "cut.xlsx").write_bytes(content[:len(content) // 2])
    (tmp_path / "text.xlsx").write_bytes(b"not a workbook")
    alerts, failed = alerts_of(spark, tmp_path)
    assert set(alerts) == {"192.0.2.9"}
    assert failed == ["SIP-report-KsearchLog-2026030308.xlsx", "cut.xlsx", "text.xlsx"]
