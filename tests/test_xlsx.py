"""The workbook cell reader on hand-written packages, including broken ones (made up for the test)."""

import io
import zipfile

import pytest

from tidemark.sources.xlsx import UnreadableWorkbook, column_number, read_cells

from xlsx_builder import workbook_bytes

NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def package(sheet_xml: str, shared: str = "", extra: dict | None = None, rels: bool = True) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{REL}"><sheets><sheet name="Data" sheetId="1" r:id="rId1"/></sheets></workbook>')
        if rels:
            z.writestr(
                "xl/_rels/workbook.xml.rels",
                '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                f'<Relationship Id="rId1" Type="{REL}/worksheet" Target="/xl/worksheets/sheet1.xml"/>'
                f'<Relationship Id="rId2" Type="{REL}/sharedStrings" Target="sharedStrings.xml"/></Relationships>',
            )
        z.writestr("xl/sharedStrings.xml", f'<sst xmlns="{NS}">{shared}</sst>')
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{NS}"><sheetData>{sheet_xml}</sheetData></worksheet>')
        for name, data in (extra or {}).items():
            z.writestr(name, data)
    return buf.getvalue()


def test_column_letters():
    assert [column_number(c) for c in ("A", "Z", "AA", "AZ", "BA", "XFD")] == [1, 26, 27, 52, 53, 16384]


def test_cell_kinds():
    shared = '<si><r><t>Rich </t></r><r><t>text</t></r><rPh><t>ignored</t></rPh></si><si><t></t></si>'
    sheet = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2" t="b"><v>1</v></c><c r="D2" t="e"><v>#N/A</v></c>'
        '<c r="E2"><v>-3.25</v></c><c r="F2" t="s"><v>1</v></c><c r="G2"/><c r="H2" t="str"><v>formula text</v></c>'
        '<c r="AA2" t="inlineStr"><is><t>inline</t></is></c></row>'
    )
    cells = read_cells(package(sheet, shared))
    assert cells == [
        ("Data", 2, 2, "Rich text", None),
        ("Data", 2, 3, None, 1.0),
        ("Data", 2, 4, "#N/A", None),
        ("Data", 2, 5, None, -3.25),
        ("Data", 2, 8, "formula text", None),
        ("Data", 2, 27, "inline", None),
    ]


def test_broken_packages_are_unreadable():
    good = workbook_bytes({"S": [["a"]]})
    with pytest.raises(UnreadableWorkbook):
        read_cells(good[: len(good) // 2])
    with pytest.raises(UnreadableWorkbook):
        read_cells(b"Drop the yearly workbooks here")
    with pytest.raises(UnreadableWorkbook):
        read_cells(package('<row r="1"><c r="A1"><v>1</v></c>'))
    no_sheet = io.BytesIO()
    with zipfile.ZipFile(no_sheet, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook xmlns="{NS}" xmlns:r="{REL}"><sheets><sheet name="X" sheetId="9" r:id="rId9"/></sheets></workbook>')
    with pytest.raises(UnreadableWorkbook):
        read_cells(no_sheet.getvalue())


def test_sheet_found_without_relationships():
    cells = read_cells(package('<row r="1"><c r="A1"><v>7</v></c></row>', rels=False))
    assert cells == [("Data", 1, 1, None, 7.0)]
