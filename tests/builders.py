"""Builders for small test inputs: rows, payloads, CSV files and workbooks. All stocks, prices and files are synthetic."""

import csv
import io
import json
import zipfile
from collections.abc import Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from hashlib import sha1
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closebook.schema import EXPORT_HEADERS, VALUE
from closebook.sources.landing import TABLE_SCHEMAS

DAY = date(2024, 1, 5)
NOON = datetime(2024, 1, 5, 12, tzinfo=UTC)
SHORT_HEADER = [EXPORT_HEADERS[name] for name in ("daily_date", "share_code", VALUE)]

_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_PACKAGE_RELS_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
_DOCUMENT_RELS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_arrow_table(schema: StructType, rows: Sequence[dict]) -> pa.Table:
    """Build an Arrow table from `rows`, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, rows: Sequence[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def append_landing_file(
    landing_dir: Path, table_name: str, rows: Sequence[dict]
) -> None:
    """Append a Parquet part file to a landing table's directory."""
    table_dir = landing_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(TABLE_SCHEMAS[table_name], rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def stored(
    row_id: int | None,
    code: str | None,
    value: int | Decimal | None = None,
    source: str | None = "a.csv",
    **overrides,
) -> dict:
    """Build a fact table row."""
    return {
        "id": row_id,
        "trade_date": DAY,
        "share_code": code,
        VALUE: value,
        "source_file": source,
        **overrides,
    }


def make_line(
    line_no: int,
    code: str | None,
    value: str | None = None,
    source: str = "a.csv",
    **overrides,
) -> dict:
    """Build a row for one line of an export or the text archive."""
    cells = {"daily_date": "05/01/2024", "share_code": code, VALUE: value}
    return {
        "source_file": source,
        "landed_at": NOON,
        "line_no": line_no,
        **cells,
        **overrides,
    }


def payload(payload_id: int, records: list[dict] | str | None, **overrides) -> dict:
    text = json.dumps(records) if isinstance(records, list) else records
    envelope = {
        "payload_id": payload_id,
        "captured_at": NOON,
        "requested_date": None,
        "provider": "feed.example",
    }
    return {**envelope, "payload": text, **overrides}


def make_stored_object(name: str, content: bytes) -> dict:
    return {
        "object_key": f"historical/{name}",
        "etag": f'"{sha1(content).hexdigest()}"',
        "size_bytes": len(content),
        "modified_at": NOON,
        "file_bytes": content,
    }


def make_csv_bytes(rows: Sequence[Sequence], **dialect) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(rows)
    return buffer.getvalue().encode()


def make_workbook(rows: Sequence[Sequence]) -> bytes:
    """Build an XLSX workbook with `rows` in its first sheet.

    Columns alternate between inline and shared strings. Cells whose value is None are omitted.
    """
    shared_strings, xml_rows = [], []
    for row_no, row in enumerate(rows, start=1):
        cells = []
        for col_idx, value in enumerate(row):
            cell_ref = f'r="{chr(ord("A") + col_idx)}{row_no}"'
            if isinstance(value, date):
                cells.append(
                    f'<c {cell_ref} s="{1 + row_no % 2}"><v>{(value - date(1899, 12, 30)).days}</v></c>'
                )
            elif isinstance(value, int | Decimal):
                cells.append(f"<c {cell_ref}><v>{value}</v></c>")
            elif value is not None and col_idx % 2:
                cells.append(f'<c {cell_ref} t="s"><v>{len(shared_strings)}</v></c>')
                shared_strings.append(f"<si><t>{escape(value)}</t></si>")
            elif value is not None:
                cells.append(
                    f'<c {cell_ref} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
                )
        xml_rows.append(f"<row>{''.join(cells)}</row>")
    return make_workbook_from_xml("".join(xml_rows), "".join(shared_strings))


def make_workbook_from_xml(
    rows: str, shared_strings: str = "", settings: str = ""
) -> bytes:
    """Build an XLSX workbook from XML fragments.

    Styles 1 and 2 are date formats and style 3 is numeric. The first sheet is deliberately stored as sheet2.xml.
    """
    parts = {
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_DOCUMENT_RELS_NS}">{settings}<sheets>'
        '<sheet name="Prices" sheetId="2" r:id="b"/><sheet name="Notes" sheetId="1" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": f'<Relationships xmlns="{_PACKAGE_RELS_NS}">'
        f'<Relationship Id="a" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="worksheets/sheet1.xml"/>'
        f'<Relationship Id="b" Type="{_DOCUMENT_RELS_NS}/worksheet" Target="worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; days&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
        '<xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        "xl/worksheets/sheet1.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData/></worksheet>',
        "xl/worksheets/sheet2.xml": f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(zipfile.ZipInfo(name), xml, zipfile.ZIP_DEFLATED)
    return buffer.getvalue()
