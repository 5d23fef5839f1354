"""Generate a small landing folder of edge cases: ties, nulls, skewed keys, boundary values and corrupt files.

All data is synthetic, and the corruption is intentional.
"""

import csv
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from closebook.schema import EXPORT_COLUMNS, EXPORT_HEADERS, MEASURES
from closebook.sources.landing import TABLE_SCHEMAS
from tests.builders import (
    make_arrow_table,
    make_csv_bytes,
    payload,
    make_stored_object,
    make_workbook,
)

KNOWN = ["VELQOR", "AAB", "AAC", "AB", "ÉCO", "NEVER", "aab", "😀Z"]
CODES = [
    "VELQOR",
    "velqor",
    "**VELQOR**",
    "VELQOR ",
    "VEL QOR",
    "AAB",
    "aab",
    "*AAB",
    "AAB\t",
    "\xa0AAC",
    "AAC",
    "AAAB",
    "AB",
    "ABB",
    "AXC",
    "éco",
    "😀Z",
    "😀",
    "ＡZ",
    "***",
    "",
    "-",
    " N/a ",
    "*nan*",
    "NONE",
    "NA",
    'Q"T,',
    "L\nF",
    "X" * 20,
    "😀" * 20,
]
DAYS = [date(2025, 12, 20) + timedelta(days) for days in range(30)] + [
    date(2024, 2, 29),
    date(2026, 9, 14),
]
TIMESTAMPS = [
    datetime(2025, 12, 31, 23, 59, 59, 999_999, UTC),
    datetime(2026, 1, 1, tzinfo=UTC),
    datetime(2026, 1, 31, 15, tzinfo=UTC),
    datetime(2026, 9, 15, tzinfo=UTC),
    datetime(2026, 9, 15, 0, 0, 0, 1, UTC),
]
SOURCES = [
    "historical/a.csv",
    "historical/B.csv",
    "historical/é.csv",
    "historical/😀.csv",
    "h" * 100,
]
TYPICAL_NUMBERS = [None, "0", "1", "1.0", "2.5", "-1"]
EDGE_CASE_NUMBERS = [
    "",
    " ",
    "-",
    "nan",
    "inf",
    "1,5",
    "1,234.50",
    "\xa07.\t",
    "+.5",
    "1e3",
    "2.5E-2",
    "1.00005",
    "-0.00005",
    "(1)",
    "1_0",
    "٣",
    "1.2.3",
    "99999999.99994",
    "99999999.99995",
    "9999999999999999.9999",
    "1e16",
    "-1e9",
    "000000000001",
]
BAD_DATES = [
    None,
    "",
    "31/02/2024",
    "01/13/2024",
    "45321",
    "2024-01-05 24:00:00",
    "5/1/202",
    "Total",
]
BAD_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    '{"name": "AB"}',
    "[1]",
    "[null]",
    "[[]]",
    '[{"name": "AB"}',
    "[{}] x",
    "[],[]",
]


class EdgeCaseGenerator(random.Random):
    def hot(self, choices: list):
        """Return a random choice, skewed so that the first item is picked at least 45% of the time."""
        return choices[0] if self.random() < 0.45 else self.choice(choices)

    def rarely(self, edge_cases: list, typical_values: list):
        return self.choice(edge_cases if self.random() < 0.06 else typical_values)

    def cells(self) -> dict:
        day = self.hot(DAYS[:14] + DAYS[-2:])
        date_formats = [
            "%d/%m/%Y",
            "%d-%m-%Y",
            "%d.%m.%Y",
            "%d-%b-%Y",
            "%d/%m/%y",
            "%Y-%m-%d",
            " %Y-%m-%d 9:30:00\t",
        ]
        return {
            "daily_date": self.rarely(
                BAD_DATES, [day.strftime(fmt) for fmt in date_formats]
            ),
            "share_code": self.hot([*CODES, None, "X" * 21]),
            **{
                measure: self.rarely(EDGE_CASE_NUMBERS, TYPICAL_NUMBERS)
                for measure in MEASURES
            },
        }

    def export_rows(self) -> list[dict]:
        sources = [*SOURCES, "h" * 101]
        rows = [
            {
                "source_file": self.hot(sources),
                "landed_at": self.choice(TIMESTAMPS),
                "line_no": line_no,
                **self.cells(),
            }
            for line_no in range(1500)
        ]
        metadata_only_row = {
            "source_file": SOURCES[1],
            "landed_at": datetime(2026, 5, 5, tzinfo=UTC),
            "line_no": 0,
        }
        return [*rows, *rows[:100], *[rows[0]] * 300, metadata_only_row]

    def archive_rows(self) -> list[dict]:
        sources = [*SOURCES, None, "h" * 101, "historical/0 +%20é.csv"]
        line_numbers = self.sample(range(5000), 500)
        return [
            {"line_no": line_no, **self.cells(), "source_file": self.choice(sources)}
            for line_no in line_numbers
        ]

    def daily_trading(self) -> list[dict]:
        keys = [
            (day, code)
            for day in DAYS
            for code in CODES
            if code == "VELQOR" or self.random() < 0.6
        ]
        measure_values = [
            None,
            Decimal(0),
            Decimal(1),
            Decimal(1),
            Decimal("2.5"),
            Decimal("99999999.9999"),
            Decimal(-1),
        ]
        rows = []
        for row_id, (day, code) in zip(self.sample(range(-50, 5000), len(keys)), keys):
            sources = ["api:x", "API:x", " api:", None, "", " nan", "a.csv"]
            source = "api:x" if day.weekday() > 4 else self.choice(sources)
            row = {
                "id": row_id,
                "trade_date": day,
                "share_code": code,
                "source_file": source,
            }
            row |= {
                measure: self.choice(
                    measure_values[2:6] if code == "VELQOR" else measure_values
                )
                for measure in MEASURES
            }
            rows.append(row | {"loaded_at": self.choice([None, *TIMESTAMPS])})
        return rows

    def snapshot_payloads(self) -> list[dict]:
        def make_record() -> dict:
            edge_cases = [
                *EDGE_CASE_NUMBERS[:-6],
                True,
                {"amount": 1},
                [1],
                1e8,
                1e15,
                0.00005,
                1.23456789,
            ]
            typical_values = [None, 1, 1, 1, 1, "1.0", 2.5]
            fields = {
                field: self.rarely(edge_cases, typical_values)
                for field in ("price", "change", "volume")
            }
            fields |= {
                "name": self.hot([*CODES, None, "X" * 21]),
                "depth": {"name": "book", "price": 9},
            }
            return {
                field: value for field, value in fields.items() if self.random() < 0.95
            }

        return [
            payload(
                payload_id,
                (
                    BAD_PAYLOADS[index]
                    if index < len(BAD_PAYLOADS)
                    else [make_record() for _ in range(self.randrange(9))]
                ),
                captured_at=self.choice(TIMESTAMPS),
                requested_date=self.rarely(
                    ["", "2026-02-30", " 2026-1-1"],
                    [None, "2026-1-2", str(self.hot(DAYS))],
                ),
                provider=self.rarely(
                    ["p" * 85, "p" * 86], ["one.example", "One.example"]
                ),
            )
            for index, payload_id in enumerate(self.sample(range(1000), 250))
        ]

    def export_files(self) -> list[dict]:
        files = []
        for file_index in range(24):
            columns = (
                self.sample(EXPORT_COLUMNS, len(EXPORT_COLUMNS))
                if file_index % 4
                else self.sample(EXPORT_COLUMNS, 9) + EXPORT_COLUMNS[-2:]
            )
            header = [
                self.choice(["", " ", "\xa0"]) + EXPORT_HEADERS[column]
                for column in columns
            ] + ["No|tes"]
            records = [
                [*map(self.cells().get, columns), "a\nb", ""]
                for _ in range(self.hot([40, 0, 5]))
            ]
            rows = [
                header,
                *(
                    record[: self.hot([len(header), len(header) + 1, 3, 0])]
                    for record in records
                ),
            ]
            if file_index % 3 == 2:
                files.append(
                    make_stored_object(f"_{file_index}.XLSX", make_workbook(rows))
                )
            else:
                dialect = (
                    {"quoting": csv.QUOTE_ALL}
                    if file_index % 2
                    else {"lineterminator": "\n"}
                )
                leading_bytes = self.choice([b"", b"\xef\xbb\xbf", b"\r\n"])
                files.append(
                    make_stored_object(
                        f"{file_index} +%20é.csv",
                        leading_bytes + make_csv_bytes(rows, **dialect),
                    )
                )
        valid_csv = files[1]["file_bytes"]
        valid_xlsx = files[2]["file_bytes"]
        edge_case_files = {
            "empty.csv": b"",
            "blank.csv": b"\xef\xbb\xbf\n\n",
            "semicolons.csv": b"Daily Date;Share Code\n05/01/2024;AB\n",
            "invalid.csv": valid_csv + b"\xff",
            "cut.xlsx": valid_xlsx[:200],
            "empty.xlsx": b"",
            "blank.xlsx": make_workbook([[], [None]]),
            "old.xls": valid_xlsx,
            "deep/complete_data.csv": valid_csv,
            "deep/Complete_data.csv": valid_csv,
            ".hidden.csv": valid_csv,
            "notes.csv.txt": valid_csv,
            "folder.csv/": b"",
        }
        wrong_prefix_file = make_stored_object("a.csv", valid_csv) | {
            "object_key": "Historical/a.csv"
        }
        return [
            *files,
            *(
                make_stored_object(name, content)
                for name, content in edge_case_files.items()
            ),
            wrong_prefix_file,
        ]


def write_edge_case_tables(folder: Path, seed: int = 7) -> None:
    generator = EdgeCaseGenerator(seed)
    files = generator.export_files()
    object_keys = [file["object_key"] for file in files]
    manifest_defaults = {"row_count": 2**40, "processed_at": "2026-01-01T00:00:00"}
    tables = {
        "export_rows": generator.export_rows(),
        "archive_rows": generator.archive_rows(),
        "daily_trading": generator.daily_trading(),
        "snapshot_payloads": generator.snapshot_payloads(),
        "export_files": files,
        "known_codes": [{"share_code": code} for code in KNOWN],
        "manifest_entries": [
            *(
                {"object_key": key, "etag": "", **manifest_defaults}
                for key in ('gone/"a".b\n😀', "", SOURCES[0])
            ),
            *(
                {
                    "object_key": file["object_key"],
                    "etag": generator.choice([file["etag"], file["etag"][1:-1]]),
                    **manifest_defaults,
                }
                for file in files[::2]
            ),
        ],
        "staging_files": [
            *(
                {"rel_path": path, "size_bytes": 0}
                for path in ("EMPTY.csv", "new.XLS", "csv", "complete_data.csv")
            ),
            *(
                {
                    "rel_path": key.partition("/")[2],
                    "size_bytes": file["size_bytes"] + generator.randrange(2),
                }
                for key, file in zip(object_keys, files)
            ),
        ],
    }
    write_tables(folder, tables)


def write_tables(folder: Path, tables: dict[str, list[dict]]) -> None:
    """Write every landing table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            folder / f"{name}.parquet",
            row_group_size=200,
        )
