"""Rows of the first sheet of an ``.xlsx`` workbook: a zip archive of XML parts, read row by row."""

from __future__ import annotations

# Rows before the header row, by dialect.
AF_SKIP_ROWS = 11
SIP_SKIP_ROWS = 7


def _column_index(ref: str) -> int:
    """0-based column of a cell reference such as 'AB12'."""
    n = 0
    for ch in ref:
        if not ch.isalpha():
            break
        n = n * 26 + (ord(ch.upper()) - 64)
    return n - 1


# Built-in number formats of spreadsheets that show a date or a time.
DATE_FORMATS = [14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47]


def _date_styles(styles: bytes, main: str) -> set:
    """Numbers of the cell styles that show a date or a time."""
    import re
    from xml.etree import ElementTree as ET

    root = ET.fromstring(styles)
    dates = set(DATE_FORMATS)
    for fmt in root.iter(main + "numFmt"):
        shown = re.sub(r'"[^"]*"|\\.|\[[^\]]*\]', "", fmt.get("formatCode", ""))
        if re.search("[ymdhs]", shown, re.IGNORECASE):
            dates.add(int(fmt.get("numFmtId")))
    cells = root.find(main + "cellXfs")
    return {i for i, xf in enumerate(cells if cells is not None else []) if int(xf.get("numFmtId", 0)) in dates}


def _number_text(value: str, is_date: bool) -> str:
    """A number cell as text: a date to the nearest second, a whole number without decimals."""
    import datetime as dt

    try:
        number = float(value)
        if is_date:
            return str(dt.datetime(1899, 12, 30) + dt.timedelta(seconds=round(number * 86400)))
        return str(int(number)) if number.is_integer() else value
    except (ValueError, OverflowError):
        return value


def workbook_rows(content: bytes, skip_rows: int):
    """Yield (row_no, values) of the first sheet; row_no is the sheet's 1-based row.

    Shared strings, inline strings, numbers, dates and booleans are read as
    text; empty cells are None. Rows up to ``skip_rows`` are skipped.
    """
    import io
    import posixpath
    import zipfile
    from xml.etree import ElementTree as ET

    main = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
    rel_ns = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        names = set(z.namelist())
        shared = []
        if "xl/sharedStrings.xml" in names:
            with z.open("xl/sharedStrings.xml") as fh:
                for _, el in ET.iterparse(fh):
                    if el.tag == main + "si":
                        shared.append("".join(t.text or "" for t in el.iter(main + "t")))
                        el.clear()
        dates = _date_styles(z.read("xl/styles.xml"), main) if "xl/styles.xml" in names else set()
        sheet = "xl/worksheets/sheet1.xml"
        if "xl/workbook.xml" in names and "xl/_rels/workbook.xml.rels" in names:
            first = ET.fromstring(z.read("xl/workbook.xml")).find(f"{main}sheets/{main}sheet")
            rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
            if first is not None:
                rid = first.get(rel_ns + "id")
                for rel in rels:
                    if rel.get("Id") == rid:
                        target = rel.get("Target").lstrip("/")
                        sheet = target if target.startswith("xl/") else posixpath.join("xl", target)
        with z.open(sheet) as fh:
            for _, el in ET.iterparse(fh):
                if el.tag != main + "row":
                    continue
                row_no = int(el.get("r"))
                if row_no > skip_rows:
                    values = {}
                    for c in el.iter(main + "c"):
                        kind, ref = c.get("t"), c.get("r")
                        if kind == "inlineStr":
                            value = "".join(t.text or "" for t in c.iter(main + "t"))
                        else:
                            v = c.find(main + "v")
                            value = None if v is None else v.text
                            if value is not None and kind == "s":
                                value = shared[int(value)]
                            elif value is not None and kind in (None, "n"):
                                value = _number_text(value, int(c.get("s", 0)) in dates)
                        if value is not None:
                            values[_column_index(ref)] = value
                    width = max(values) + 1 if values else 0
                    yield row_no, [values.get(i) for i in range(width)]
                el.clear()
