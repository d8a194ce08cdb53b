"""Read the cells of one .xlsx workbook with the standard library.

A small per-file helper used inside ``mapInPandas``: it opens the zip
package, finds each sheet through the workbook relationships, resolves
shared and inline strings and yields one tuple per cell that has a value.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterable, Iterator


class UnreadableWorkbook(Exception):
    """The bytes do not form a readable .xlsx workbook."""


_REF = re.compile(r"^([A-Za-z]+)([0-9]+)$")


def _local(tag: str) -> str:
    return tag.rsplit("}", 1)[-1]


def column_number(letters: str) -> int:
    """1-based column number of a column reference: A is 1, Z is 26, AA is 27."""
    n = 0
    for ch in letters.upper():
        n = n * 26 + (ord(ch) - ord("A") + 1)
    return n


def _text_of(el: ET.Element) -> str:
    """Text of a string item: plain ``t`` children and rich-text runs, without phonetic runs."""
    parts = []
    for child in el:
        name = _local(child.tag)
        if name == "t":
            parts.append(child.text or "")
        elif name == "r":
            for t in child:
                if _local(t.tag) == "t":
                    parts.append(t.text or "")
    return "".join(parts)


def _shared_strings(z: zipfile.ZipFile, path: str | None) -> list[str]:
    if not path or path not in z.namelist():
        return []
    root = ET.fromstring(z.read(path))
    return [_text_of(si) for si in root if _local(si.tag) == "si"]


def _sheet_parts(z: zipfile.ZipFile) -> tuple[list[tuple[str, str]], str | None]:
    """(sheet name, part path) in workbook order, and the shared strings part."""
    names = set(z.namelist())
    if "xl/workbook.xml" not in names:
        raise UnreadableWorkbook("missing xl/workbook.xml")
    rels_path = "xl/_rels/workbook.xml.rels"
    targets: dict[str, str] = {}
    shared = None
    if rels_path in names:
        for rel in ET.fromstring(z.read(rels_path)):
            target = rel.get("Target", "")
            part = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
            targets[rel.get("Id", "")] = part
            if rel.get("Type", "").endswith("/sharedStrings"):
                shared = part
    if shared is None and "xl/sharedStrings.xml" in names:
        shared = "xl/sharedStrings.xml"
    sheets = []
    root = ET.fromstring(z.read("xl/workbook.xml"))
    for el in root.iter():
        if _local(el.tag) != "sheet":
            continue
        rid = next((v for k, v in el.attrib.items() if _local(k) == "id"), None)
        part = targets.get(rid or "")
        if part is None:
            sid = el.get("sheetId", "")
            part = f"xl/worksheets/sheet{sid}.xml"
        if part not in names:
            raise UnreadableWorkbook(f"missing sheet part {part}")
        sheets.append((el.get("name", ""), part))
    return sheets, shared


def _sheet_cells(data: bytes, shared: list[str]) -> Iterator[tuple[int, int, str | None, float | None]]:
    row_no = 0
    for _, el in ET.iterparse(io.BytesIO(data), events=("end",)):
        name = _local(el.tag)
        if name == "row":
            el.clear()
            continue
        if name != "c":
            continue
        ref = el.get("r")
        m = _REF.match(ref) if ref else None
        if m is None:
            raise UnreadableWorkbook(f"cell without a reference: {ref!r}")
        col, row_no = column_number(m.group(1)), int(m.group(2))
        kind = el.get("t", "n")
        value = None
        inline = None
        for child in el:
            cname = _local(child.tag)
            if cname == "v":
                value = child.text
            elif cname == "is":
                inline = _text_of(child)
        if kind == "inlineStr":
            text = inline if inline is not None else value
            if text:
                yield row_no, col, text, None
        elif kind == "s":
            if value is not None:
                text = shared[int(value)]
                if text:
                    yield row_no, col, text, None
        elif kind in ("str", "e", "d"):
            if value:
                yield row_no, col, value, None
        elif kind == "b":
            if value is not None:
                yield row_no, col, None, float(int(value))
        else:
            if value is not None and value != "":
                yield row_no, col, None, float(value)
        el.clear()


def read_cells(content: bytes) -> list[tuple[str, int, int, str | None, float | None]]:
    """All cells with a value: (sheet, row, column, text, number)."""
    return read_workbook(content)[1]


def read_workbook(content: bytes) -> tuple[list[str], list[tuple[str, int, int, str | None, float | None]]]:
    """The sheet names, and all cells with a value: (sheet, row, column, text, number).

    Raises :class:`UnreadableWorkbook` when the bytes are not a readable
    workbook; a file is either read whole or not at all.
    """
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
    except (zipfile.BadZipFile, ValueError) as e:
        raise UnreadableWorkbook(f"not a zip archive: {e}") from e
    try:
        sheets, shared_path = _sheet_parts(z)
        shared = _shared_strings(z, shared_path)
        out = []
        for sheet, part in sheets:
            for row, col, text, number in _sheet_cells(z.read(part), shared):
                out.append((sheet, row, col, text, number))
        return [sheet for sheet, _ in sheets], out
    except UnreadableWorkbook:
        raise
    except Exception as e:
        raise UnreadableWorkbook(f"{type(e).__name__}: {e}") from e


PARSED_COLUMNS = ["path", "sheet", "row_idx", "col_idx", "text", "number", "reason"]


def parse_batches(batches: Iterable) -> Iterator:
    """``mapInPandas`` body: pandas batches of (path, content) to cell rows.

    A readable file yields its cells with a NULL reason; an unreadable one
    yields a single row carrying only the path and the reason.
    """
    import pandas as pd

    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            try:
                cells = read_cells(bytes(content))
            except UnreadableWorkbook as e:
                yield pd.DataFrame([[path, None, None, None, None, None, str(e)]], columns=PARSED_COLUMNS)
                continue
            if not cells:
                continue
            frame = pd.DataFrame(cells, columns=["sheet", "row_idx", "col_idx", "text", "number"])
            frame.insert(0, "path", path)
            frame["row_idx"] = frame["row_idx"].astype("int32")
            frame["col_idx"] = frame["col_idx"].astype("int32")
            frame["number"] = frame["number"].astype("float64")
            frame["reason"] = None
            yield frame[PARSED_COLUMNS]


def count_batches(batches: Iterable) -> Iterator:
    """``mapInPandas`` body: (path, size_bytes, content) to (path, size_bytes, readable, sheets, cells)."""
    import pandas as pd

    for batch in batches:
        rows = []
        for path, size, content in zip(batch["path"], batch["size_bytes"], batch["content"]):
            try:
                sheets, cells = read_workbook(bytes(content))
                rows.append((path, size, True, len(sheets), len(cells)))
            except UnreadableWorkbook:
                rows.append((path, size, False, 0, 0))
        yield pd.DataFrame(rows, columns=["path", "size_bytes", "readable", "sheets", "cells"])
