"""Row-by-row reference implementation in plain Python, used to verify the Spark jobs."""

import csv
import io
import json
import re
import zipfile
from datetime import UTC, date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext
from pathlib import Path
from xml.dom import minidom

import pyarrow.parquet as pq

from closebook.schema import EXPORT_HEADERS, FEED_MEASURES, MEASURES, VALUE
from closebook.sources.export_files import NULL_MARKERS

WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in range(0x3001)
    if chr(code_point).isspace() and not 0x1C <= code_point <= 0x1F
)
MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()


def read_landing_table(landing_dir: Path, table_name: str) -> list[dict]:
    return pq.read_table(landing_dir / f"{table_name}.parquet").to_pylist()


def clean_code(cell: str | None) -> str | None:
    return cell and cell.replace("*", "").strip(WHITE_SPACE).upper().replace(" ", "")


def export_code(cell: str | None) -> str:
    return (
        ""
        if cell is None
        or cell.strip(WHITE_SPACE).lower() in ("nan", "none", "n/a", "-")
        else clean_code(cell)
    )


def repair_code(code: str) -> str:
    return "".join(char for char in code if char not in "* ").upper()


def day(cell: str | None) -> date | None:
    text = (cell or "").strip(WHITE_SPACE)
    try:
        if match := re.fullmatch(r"(\d\d?)([-/.])(\d\d?)\2(\d{4})", text, re.ASCII):
            return date(int(match[4]), int(match[3]), int(match[1]))
        if match := re.fullmatch(r"(\d\d?)/(\d\d?)/(\d\d)", text, re.ASCII):
            return date(2000 + int(match[3]), int(match[2]), int(match[1]))
        if match := re.fullmatch(r"(\d\d?)-(\w{3})-(\d{4})", text, re.ASCII):
            return date(
                int(match[3]), MONTHS.index(match[2].lower()) + 1, int(match[1])
            )
        if match := re.fullmatch(
            r"(\d{4})-(\d\d?)-(\d\d?)(?: (\d\d?):(\d\d):(\d\d))?", text, re.ASCII
        ):
            return datetime(*map(int, match.groups("0"))).date()
    except ValueError:
        pass
    return None


def parse_number(cell: object) -> Decimal | None:
    text = cell.strip(WHITE_SPACE) if isinstance(cell, str) else ""
    return (
        Decimal(text)
        if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
        else None
    )


def fits_measure_type(value: Decimal | None, measure: str) -> bool:
    limit = Decimal(10 ** (16 if measure.startswith("total") else 8)) - Decimal(
        "0.00005"
    )
    return value is None or value.copy_abs() < limit


def round_to_scale(value: Decimal | None) -> Decimal | None:
    return value if value is None else value.quantize(Decimal("0.0001"), ROUND_HALF_UP)


def estimate_value(price: Decimal | None, volume: Decimal | None) -> Decimal | None:
    with localcontext(prec=200):
        return None if price is None or volume is None else price * volume


def build_valid_row(
    trade_date: date | None, code: str | None, source_file: str | None, measures: dict
) -> dict | None:
    if not code or not trade_date or len(code) > 20 or len(source_file or "") > 100:
        return None
    if not all(
        fits_measure_type(value, measure) for measure, value in measures.items()
    ):
        return None
    rounded_measures = {
        measure: round_to_scale(value) for measure, value in measures.items()
    }
    return {
        "trade_date": trade_date,
        "share_code": code,
        **rounded_measures,
        "source_file": source_file,
    }


def export_row(line: dict) -> dict | None:
    measures = {
        measure: parse_number((line[measure] or "").replace(",", ""))
        for measure in MEASURES
    }
    return build_valid_row(
        day(line["daily_date"]),
        export_code(line["share_code"]),
        line["source_file"],
        measures,
    )


def archive_rows(lines: list[dict], read_code=clean_code) -> list[dict]:
    rows = []
    for line in sorted(lines, key=lambda line: line["line_no"]):
        measures = {measure: parse_number(line[measure]) for measure in MEASURES}
        rows.append(
            build_valid_row(
                day(line["daily_date"]),
                read_code(line["share_code"]),
                line["source_file"],
                measures,
            )
        )
    return [row for row in rows if row]


def parse_payload(payload: dict) -> tuple[date, list[dict]] | None:
    """Return the payload's trade date and records, or None if the payload is invalid."""
    requested_date = payload["requested_date"]
    trade_date = payload["captured_at"].astimezone(UTC).date()
    if requested_date is not None:
        trade_date = re.fullmatch(r"\d{4}-\d+-\d+", requested_date) and day(
            requested_date
        )
    try:
        records = json.loads(payload["payload"] or "", parse_float=str, parse_int=str)
    except ValueError:
        return None
    is_valid = (
        trade_date
        and isinstance(records, list)
        and all(isinstance(record, dict) for record in records)
    )
    return (trade_date, records) if is_valid else None


def parse_feed_rows(payloads: list[dict]) -> list[dict]:
    """Return the valid feed rows in capture order."""
    rows = []
    for payload in sorted(
        payloads, key=lambda payload: (payload["captured_at"], payload["payload_id"])
    ):
        trade_date, records = parse_payload(payload) or (None, [])
        for record in records:
            price, change, volume = (
                parse_number(record.get(field))
                for field in ("price", "change", "volume")
            )
            measures = dict(
                zip(
                    FEED_MEASURES,
                    (price, change, volume, estimate_value(price, volume)),
                )
            )
            source_file = f"api:{payload['provider']}:{trade_date}"
            rows.append(
                build_valid_row(
                    trade_date, clean_code(record.get("name")), source_file, measures
                )
            )
    return [row for row in rows if row]


def is_export(file: dict) -> bool:
    name = file["object_key"].rpartition("/")[2]
    is_export_name = (
        name.lower().endswith((".csv", ".xlsx", ".xls"))
        and name[0] != "."
        and name != "complete_data.csv"
    )
    return is_export_name and file["object_key"].startswith("historical/")


def read_sheet_rows(content: bytes) -> list[list[str]]:
    workbook = zipfile.ZipFile(io.BytesIO(content))

    def find_elements(part: str, tag: str) -> list:
        return (
            minidom.parseString(workbook.read(part)).getElementsByTagName(tag)
            if part in workbook.namelist()
            else []
        )

    def get_text(node, tag: str) -> str:
        return "".join(
            child.data
            for element in node.getElementsByTagName(tag)
            for child in element.childNodes
        )

    relationships = find_elements("xl/_rels/workbook.xml.rels", "Relationship")
    targets = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    shared_strings = [
        get_text(item, "t") for item in find_elements("xl/sharedStrings.xml", "si")
    ]
    rows = []
    for row in find_elements(
        "xl/"
        + targets[find_elements("xl/workbook.xml", "sheet")[0].getAttribute("r:id")],
        "row",
    ):
        cells = {}
        for cell in row.getElementsByTagName("c"):
            value = get_text(cell, "t") or get_text(cell, "v")
            if cell.getAttribute("t") == "s":
                value = shared_strings[int(value)]
            elif cell.getAttribute("s") in ("1", "2"):
                value = str(datetime(1899, 12, 30) + timedelta(days=float(value)))
            if value:
                cells[ord(cell.getAttribute("r")[0]) - ord("A")] = value
        if cells:
            rows.append(
                [
                    cells.get(index, "")
                    for index in range(len(rows[0]) if rows else max(cells) + 1)
                ]
            )
    return rows


def parse_export_file(file: dict) -> tuple[str, list[str], list[dict]]:
    """Parse an export file and return its status, header and records."""
    key = file["object_key"]
    content = file["file_bytes"]
    if key.lower().endswith(".xls"):
        return "unsupported", [], []
    try:
        if key.lower().endswith(".csv"):
            rows = [
                row
                for row in csv.reader(
                    io.StringIO(content.decode("utf-8-sig"), newline="")
                )
                if row
            ]
        else:
            rows = read_sheet_rows(content)
    except (UnicodeDecodeError, zipfile.BadZipFile):
        return "unreadable", [], []
    if not rows:
        return "empty", [], []
    header = [name.strip(WHITE_SPACE) for name in rows[0]]
    if not {"Daily Date", "Share Code"} <= set(header):
        return "missing_columns", header, []
    records = []
    for row in rows[1:]:
        if len(row) <= len(header):
            cells = {
                name: None if cell in NULL_MARKERS else cell
                for name, cell in reversed(list(zip(header, row)))
            }
            records.append(
                {
                    "source_file": key,
                    **{
                        column: cells.get(name)
                        for column, name in EXPORT_HEADERS.items()
                    },
                }
            )
    return "accepted", header, records


def read_valid_rows(file: dict) -> list[dict]:
    return [row for row in map(export_row, parse_export_file(file)[2]) if row]


def find_pending_files(files: list[dict], manifest: list[dict]) -> list[dict]:
    processed = {(entry["object_key"], entry["etag"]) for entry in manifest}
    return [
        file
        for file in files
        if is_export(file)
        and (file["object_key"], file["etag"].strip('"')) not in processed
    ]


def key_of(row: dict) -> tuple:
    return row["trade_date"], row["share_code"]


def consolidate(archived: list[dict], incoming: list[dict]) -> list[dict]:
    """Return the merged archive, deduplicated and sorted by trade date and share code."""

    def rank(row: dict, is_archived: bool) -> tuple:
        value_key, *measure_keys = (
            (row[name] is None, -(row[name] or 0)) for name in (VALUE, *MEASURES)
        )
        return (
            value_key,
            row["source_file"] is None,
            row["source_file"] or "",
            is_archived,
            measure_keys,
        )

    best_by_key = {}
    candidates = [(row, True) for row in archived] + [(row, False) for row in incoming]
    for row, _ in sorted(candidates, key=lambda candidate: rank(*candidate)):
        best_by_key.setdefault(key_of(row), row)
    return sorted(best_by_key.values(), key=key_of)


def simulate_runs(
    archive: list[dict], manifest: list[dict], *store_snapshots: list[dict]
) -> tuple[list[dict], list[dict]]:
    """Return the archive and manifest after consolidating two object store snapshots on consecutive days."""
    entries = {entry["object_key"]: entry for entry in manifest}
    for files, run_time in zip(
        store_snapshots, ("2026-12-31T00:00:00", "2027-01-01T00:00:00")
    ):
        accepted_files = [
            (file, read_valid_rows(file))
            for file in find_pending_files(files, [*entries.values()])
            if parse_export_file(file)[0] == "accepted"
        ]
        archive = consolidate(
            archive, [row for _, rows in accepted_files for row in rows]
        )
        for file, rows in accepted_files:
            metadata = {
                "etag": file["etag"].strip('"'),
                "row_count": len(set(map(key_of, rows))),
                "processed_at": run_time,
            }
            entries[file["object_key"]] = {"object_key": file["object_key"], **metadata}
    return archive, [*entries.values()]


def is_provisional(row: dict) -> bool:
    return (row["source_file"] or "").startswith("api:")


def upsert(
    table: list[dict], rows: list[dict], run_time: datetime, guarded: bool = False
) -> list[dict]:
    """Return the table after upserting `rows` in order. Inserted rows have a null id.

    If `guarded` is true, existing rows are updated only when they are provisional.
    """
    rows_by_key = {key_of(row): row for row in table}
    for row in rows:
        existing = rows_by_key.get(key_of(row))
        if not (guarded and existing and not is_provisional(existing)):
            rows_by_key[key_of(row)] = {
                **(existing or dict.fromkeys(["id", *MEASURES])),
                **row,
                "loaded_at": run_time,
            }
    return list(rows_by_key.values())


def repair_table(table: list[dict]) -> list[dict]:
    def rank(row: dict) -> tuple:
        return (
            -(row[VALUE] or 0),
            row["share_code"] == repair_code(row["share_code"]),
            row["id"],
        )

    best_by_key = {}
    for row in sorted(table, key=rank):
        repaired_row = {**row, "share_code": repair_code(row["share_code"])}
        best_by_key.setdefault(key_of(repaired_row), repaired_row)
    return list(best_by_key.values())


def one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )
