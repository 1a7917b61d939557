"""Decoding of one ``.xlsx`` workbook into rows of cell texts.

Used inside Spark tasks (see :mod:`revlens.sources.workbooks`); it depends
only on the standard library so every executor can import it. A workbook is
a zip of XML parts: ``xl/workbook.xml`` lists the sheets, relationships map
them to part names, ``xl/sharedStrings.xml`` holds shared text and
``xl/styles.xml`` tells which number formats are dates.

Cell texts: text cells unchanged; numbers as the shortest decimal text of
their value (whole numbers without a fraction); numbers in a date format as
``YYYY-MM-DD`` (plus `` HH:MM:SS`` when there is a time part), counting days
from 1899-12-30 (or 1904-01-01 in 1904-based workbooks); booleans as
``TRUE`` / ``FALSE``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}"
PKG_REL = "{http://schemas.openxmlformats.org/package/2006/relationships}"

# Built-in number formats that display dates or times (ECMA-376 part 1, 18.8.30).
BUILTIN_DATE_FORMATS = frozenset([14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47])

_QUOTED = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')
_DATE_TOKEN = re.compile(r"[dmyhs]", re.IGNORECASE)
_CELL_REF = re.compile(r"([A-Z]+)(\d+)")


def is_date_format(code: str) -> bool:
    """True when a custom number format code shows a date or time."""
    stripped = _QUOTED.sub("", code)
    if stripped.lower() in ("general", ""):
        return False
    return bool(_DATE_TOKEN.search(stripped))


def column_index(letters: str) -> int:
    """0-based column index of ``A``, ``B``, ..., ``AA``."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def number_text(value: float) -> str:
    """Shortest decimal text of a number; whole numbers have no fraction."""
    if value != value or value in (float("inf"), float("-inf")):
        return repr(value)
    if value.is_integer() and abs(value) < 1e21:
        return str(int(value))
    return format(Decimal(repr(value)), "f")


def serial_text(serial: float, date1904: bool) -> str:
    """A date serial as ``YYYY-MM-DD`` or ``YYYY-MM-DD HH:MM:SS``; the number itself if no date has it."""
    base = dt.datetime(1904, 1, 1) if date1904 else dt.datetime(1899, 12, 30)
    days = int(serial // 1)
    seconds = int(round((serial - days) * 86400))
    try:
        stamp = base + dt.timedelta(days=days, seconds=seconds)
    except OverflowError:
        return number_text(serial)
    if stamp.hour == 0 and stamp.minute == 0 and stamp.second == 0:
        return stamp.strftime("%Y-%m-%d")
    return stamp.strftime("%Y-%m-%d %H:%M:%S")


def _text_of(node) -> str:
    """Concatenated ``<t>`` texts of a string item, leaving out phonetic runs."""
    phonetic = {id(t) for run in node.iter(f"{MAIN}rPh") for t in run.iter(f"{MAIN}t")}
    return "".join(t.text for t in node.iter(f"{MAIN}t") if t.text and id(t) not in phonetic)


class Workbook:
    """The parts of one workbook needed to read its cells."""

    def __init__(self, content: bytes) -> None:
        self.zip = zipfile.ZipFile(io.BytesIO(content))
        names = set(self.zip.namelist())
        self.names = names
        wb = ET.fromstring(self.zip.read("xl/workbook.xml"))
        pr = wb.find(f"{MAIN}workbookPr")
        self.date1904 = pr is not None and pr.get("date1904") in ("1", "true")
        targets = {}
        rels_name = "xl/_rels/workbook.xml.rels"
        if rels_name in names:
            for rel in ET.fromstring(self.zip.read(rels_name)).iter(f"{PKG_REL}Relationship"):
                target = rel.get("Target", "")
                path = target.lstrip("/") if target.startswith("/") else posixpath.normpath(f"xl/{target}")
                targets[rel.get("Id")] = path
        self.sheets = []
        for sheet in wb.iter(f"{MAIN}sheet"):
            part = targets.get(sheet.get(f"{REL}id"))
            self.sheets.append((sheet.get("name"), part))
        self.shared = self._shared_strings()
        self.date_styles = self._date_styles()

    def _shared_strings(self) -> list[str]:
        name = "xl/sharedStrings.xml"
        if name not in self.names:
            return []
        root = ET.fromstring(self.zip.read(name))
        return [_text_of(si) for si in root.iter(f"{MAIN}si")]

    def _date_styles(self) -> set[int]:
        name = "xl/styles.xml"
        if name not in self.names:
            return set()
        root = ET.fromstring(self.zip.read(name))
        custom = {}
        fmts = root.find(f"{MAIN}numFmts")
        if fmts is not None:
            for f in fmts.iter(f"{MAIN}numFmt"):
                custom[int(f.get("numFmtId"))] = f.get("formatCode", "")
        out = set()
        xfs = root.find(f"{MAIN}cellXfs")
        if xfs is not None:
            for i, xf in enumerate(xfs.iter(f"{MAIN}xf")):
                fid = int(xf.get("numFmtId", "0"))
                if fid in BUILTIN_DATE_FORMATS or (fid in custom and is_date_format(custom[fid])):
                    out.add(i)
        return out

    def _cell_text(self, cell) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            node = cell.find(f"{MAIN}is")
            return None if node is None else _text_of(node)
        v = cell.find(f"{MAIN}v")
        if v is None or v.text is None:
            return None
        raw = v.text
        if kind == "s":
            return self.shared[int(raw)]
        if kind == "b":
            return "TRUE" if raw.strip() in ("1", "true") else "FALSE"
        if kind in ("str", "e", "d"):
            return raw
        try:
            number = float(raw)
        except ValueError:
            return raw
        style = int(cell.get("s", "0"))
        if style in self.date_styles:
            return serial_text(number, self.date1904)
        return number_text(number)

    def sheet_rows(self, part: str | None) -> list[list[str | None]]:
        """All rows 1..last row holding a cell, each as cells from column A to the last used column."""
        if not part or part not in self.names:
            return []
        cells: dict[int, dict[int, str]] = {}
        max_row, max_col = 0, -1
        row_no = 0
        with self.zip.open(part) as stream:
            for _, elem in ET.iterparse(stream, events=("end",)):
                if elem.tag != f"{MAIN}row":
                    continue
                r = elem.get("r")
                row_no = int(r) if r else row_no + 1
                col = -1
                for c in elem.iter(f"{MAIN}c"):
                    ref = c.get("r")
                    m = _CELL_REF.match(ref) if ref else None
                    col = column_index(m.group(1)) if m else col + 1
                    text = self._cell_text(c)
                    if text is None:
                        continue
                    cells.setdefault(row_no, {})[col] = text
                    max_row = max(max_row, row_no)
                    max_col = max(max_col, col)
                elem.clear()
        width = max_col + 1
        return [
            [cells.get(r, {}).get(c) for c in range(width)] for r in range(1, max_row + 1)
        ]


def workbook_rows(content: bytes) -> Iterator[tuple[int, str, int, list[str | None]]]:
    """(sheet_index, sheet name, row number, cells) for every sheet row of a workbook."""
    book = Workbook(content)
    for index, (name, part) in enumerate(book.sheets):
        for row_no, cells in enumerate(book.sheet_rows(part), start=1):
            yield index, name, row_no, cells
