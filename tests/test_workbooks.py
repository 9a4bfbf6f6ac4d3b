"""The workbook reader decodes .xlsx files built by the test, and headers are promoted."""

import datetime as dt
import os
import zipfile

from plancast.sources import header as hdr
from plancast.sources import workbooks as wb

_NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'


def _write_xlsx(path, sheets, shared):
    """Hand-written workbook: shared strings, sparse cells, inline and boolean cells."""
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("[Content_Types].xml", "<Types/>")
        z.writestr("xl/workbook.xml",
                   f'<workbook {_NS} xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
                   "<sheets>" + "".join(f'<sheet name="{n}" sheetId="{i + 1}" r:id="rId{i + 1}"/>'
                                        for i, n in enumerate(sheets)) + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i + 1}" Target="worksheets/s{i + 1}.xml" Type="x"/>'
                             for i in range(len(sheets))) + "</Relationships>")
        z.writestr("xl/sharedStrings.xml",
                   f"<sst {_NS}>" + "".join(f"<si><t>{s}</t></si>" for s in shared[:-1])
                   + f"<si><r><t>{shared[-1][:3]}</t></r><r><t>{shared[-1][3:]}</t></r></si></sst>")
        for i, body in enumerate(sheets.values()):
            z.writestr(f"xl/worksheets/s{i + 1}.xml", f"<worksheet {_NS}><sheetData>{body}</sheetData></worksheet>")


def _sample(folder):
    shared = ["COMPONENT", "factory", "CZ", "ETD: C", "rich text"]
    supply = (
        '<row r="1"><c r="A1" t="inlineStr"><is><t>banner</t></is></c></row>'
        '<row r="3"><c r="B3" t="s"><v>0</v></c><c r="C3" t="s"><v>1</v></c><c r="D3"><v>45964</v></c></row>'
        '<row r="4"><c r="A4"><v>x</v></c><c r="B4" t="inlineStr"><is><t>PSU-1</t></is></c>'
        '<c r="C4" t="s"><v>2</v></c><c r="D4"><v>12.5</v></c></row>'
        '<row r="6"><c r="B6" t="s"><v>4</v></c><c r="D6" t="b"><v>1</v></c></row>')
    other = '<row r="1"><c r="A1" t="s"><v>3</v></c></row>'
    path = os.path.join(folder, "plan_a.xlsx")
    _write_xlsx(path, {"SUPPLY": supply, "notes": other}, shared)
    return path


def test_decode_named_and_first_sheet(scratch):
    path = _sample(scratch)
    with open(path, "rb") as fh:
        content = fh.read()
    rows = list(wb.decode_workbook(content, "SUPPLY"))
    assert [r[1] for r in rows] == [1, 3, 4, 6]
    assert rows[1][2] == [None, "COMPONENT", "factory", "45964"]
    assert rows[2][2] == ["x", "PSU-1", "CZ", "12.5"]
    assert rows[3][2] == [None, "rich text", None, "TRUE"]
    assert list(wb.decode_workbook(content))[0][0] == "SUPPLY"
    assert list(wb.decode_workbook(content, "notes"))[0][2] == ["ETD: C"]


def test_scan_and_promote_header(spark, scratch):
    _sample(scratch)
    rows = wb.scan_workbooks(spark, scratch, sheet="SUPPLY")
    assert rows.count() == 4
    cells = hdr.promote_header(rows, header_row=3, first_col=1, first_name="COMPONENT")
    got = {(r.src_row, r.col_idx): (r.header, r.value) for r in cells.collect()}
    assert got[(4, 1)] == ("COMPONENT", "PSU-1")
    assert got[(4, 2)] == ("factory", "CZ")
    assert got[(4, 3)] == ("45964", "12.5")
    assert (4, 0) not in got
    assert got[(6, 3)] == ("45964", "TRUE")
    week = cells.select(wb.excel_serial_date("header").alias("d")).where("d is not null").first().d
    assert week == dt.date(2025, 11, 3)


def test_column_index():
    assert wb.column_index("A1") == 0
    assert wb.column_index("E3") == 4
    assert wb.column_index("AA10") == 26


def test_sheet_cells_for_attach_and_forecast_layouts(spark):
    # Made-up promoted cells of one attach-rate row and one forecast row.
    ddl = "src_file string, sheet string, src_row long, col_idx int, header string, value string"
    attach = spark.createDataFrame([
        ("a.xlsx", "S", 5, 0, "System SubModel", "Sys 1"),
        ("a.xlsx", "S", 5, 1, "Measure", "Attach Rate As Is"),
        ("a.xlsx", "S", 5, 2, "SOI SubModel - Product Code", "SOI1"),
        ("a.xlsx", "S", 5, 8, "Attach Rate Units per Sys. [Apr-FY24]", "0.5"),
        ("a.xlsx", "S", 5, 9, "Attach Rate Units per Sys. [May-FY24]", None),
    ], ddl)
    rows = hdr.attach_cells_from_sheet(attach).orderBy("col_idx").collect()
    assert [(r.system_submodel, r.measure, r.soi_code, r.col_idx, r.rate) for r in rows] == [
        ("Sys 1", "Attach Rate As Is", "SOI1", 8, 0.5), ("Sys 1", "Attach Rate As Is", "SOI1", 9, None)]
    forecast = spark.createDataFrame([
        ("f.xlsx", "S", 2, 0, "Product Code", "SOI1"),
        ("f.xlsx", "S", 2, 1, "Measure", "Units"),
        ("f.xlsx", "S", 2, 2, "Lead time wks", "14"),
        ("f.xlsx", "S", 2, 3, "Units [Nov 2025]", "44"),
    ], ddl)
    got = [(r.product_code, r.period_header, r.qty) for r in
           hdr.forecast_cells_from_sheet(forecast).orderBy("col_idx").collect()]
    assert got == [("SOI1", "Lead time wks", 14.0), ("SOI1", "Units [Nov 2025]", 44.0)]


def test_tabular_sheets(spark):
    # Made-up promoted cells of a master sheet and a purchase-order template.
    ddl = "src_file string, sheet string, src_row long, col_idx int, header string, value string"
    master = spark.createDataFrame([
        ("m.xlsx", "groups", 2, 0, "GROUP", "G1"), ("m.xlsx", "groups", 2, 3, "COMPONENT", "C1"),
        ("m.xlsx", "groups", 2, 5, "CODENUMBER", "100"), ("m.xlsx", "groups", 2, 8, "USAGE", "2"),
        ("m.xlsx", "groups", 3, 0, "GROUP", None), ("m.xlsx", "groups", 3, 8, "USAGE", None),
    ], ddl)
    rows = {r.src_row: r for r in hdr.group_master_from_sheet(master).collect()}
    assert (rows[2].group_code, rows[2].component, rows[2].codenumber, rows[2].usage) == ("G1", "C1", "100", 2.0)
    assert rows[3].group_code is None and rows[3].usage is None
    po = spark.createDataFrame([
        ("p.xlsx", "po_data", 2, 0, "REQUESTOR", "PLN-1"), ("p.xlsx", "po_data", 2, 1, "VENDOR", "V AB"),
        ("p.xlsx", "po_data", 2, 3, "REQD_DATE", "45964"), ("p.xlsx", "po_data", 2, 4, "ORDER_QTY", "7.0"),
    ], ddl)
    line = hdr.po_lines_from_sheet(po).first()
    assert (line.requestor, line.vendor, line.reqd_date, line.order_qty) == (
        "PLN-1", "V AB", dt.date(2025, 11, 3), 7.0)
