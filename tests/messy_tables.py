"""Generate small raw tables with frequent nulls, duplicates and malformed values wherever they can occur.

All names, values and deliberately corrupted strings are synthetic.
"""

import hashlib
import random
from calendar import monthrange
from datetime import date
from pathlib import Path

from ledgerstar.layout import (
    CAPITAL_AMOUNTS,
    CAPITAL_RATIOS,
    LIQUIDITY_RATIOS,
    MONTHLY_AMOUNTS,
)
from tests.tables import monthly_row, quarterly_row, serial, write_tables

EDGE_CASE_NUMBERS = [
    *[
        None,
        "",
        "  ",
        " ",
        "n/a",
        "NaN",
        "1,204.5",
        "\t5",
        "5\n",
        "１２",
        "1e30",
        "1.2.3",
        "-",
        ".",
    ],
    *[
        "0",
        "-0.0",
        "0.00004",
        "-0.00005",
        "0.0000005",
        " 7 ",
        " -.5",
        "+5.",
        "1.2E+03",
        "3e2",
        "-12.5",
    ],
    *[
        "1.3180000000000001",
        "999999999999.999999",
        "1000000000000",
        "99999999999999.9999995",
        "1e15",
    ],
]
EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "Jun-20",
    "-45",
    "-0.4",
    "2958466",
    "99999999999",
    "46233.5",
    " 46234 ",
    "4.6234e4",
    "0",
]
LOAD_TIMES = [
    "2025-03-01",
    "2025-12-31T23:59:59.999999",
    "2026-01-01",
    "2026-06-29T13:59:00",
    "2026-06-30T14:30:00",
]
MAPPING = [
    ("A", "01", "Bank A"),
    ("A", "01", "Bank A"),
    ("A", " 02 ", "Bank A "),
    ("a", "02", "Bank a"),
    ("B", "03", None),
    ("C", "04", "Bank 4"),
    ("Ａ", "05", "Wide"),
    ("\U0001d400", "05", "Bold"),
    (" ", "06", ""),
    (None, "07", "Bank 7"),
    (None, "03", "Nameless"),
    ("SILENT", "099", "Silent"),
    ("BLANK", " ", "Blank"),
    (None, None, None),
]
METRICS = ["cpi_index", "cpi_qoq_pct", "cpi_contribution_index_points"]


def write_messy_tables(base_dir: Path, seed: int) -> str:
    rng = random.Random(seed)

    def maybe_replace(value, alternatives, probability=0.1):
        return rng.choice(alternatives) if rng.random() < probability else value

    def make_number_cell(edge_case_rate=0.06):
        return maybe_replace(
            rng.choice(["10", "20", f"{rng.uniform(0, 900):.5f}"]),
            EDGE_CASE_NUMBERS,
            edge_case_rate,
        )

    def make_date_cell(day):
        return maybe_replace(
            serial(maybe_replace(day, [day.replace(day=15)], 0.05)),
            EDGE_CASE_DATES,
            0.06,
        )

    def drop_or_duplicate(rows):
        return [row for row in rows for _ in range(maybe_replace(1, [0, 2, 3], 0.12))]

    years = [2012, 2013, 2017, 2018, 2020, 2021, 2024, 2025, 2026, 2027]
    month_ends = [
        date(year, month, monthrange(year, month)[1])
        for year in years
        for month in range(1, 13)
    ]
    quarter_ends = [day for day in month_ends if day.month % 3 == 0]
    label_dates = [
        date(1948, 9, 1),
        date(2026, 5, 1),
        *(day.replace(day=1) for day in quarter_ends),
    ]

    def make_panel_rows(make_row, days, columns):
        rows = []
        for code in "12345678":
            for day in drop_or_duplicate(day for day in days if rng.random() < 0.8):
                row = make_row(
                    code,
                    day,
                    rng.choice(LOAD_TIMES),
                    **{column: make_number_cell() for column in columns},
                )
                row["period"], row["entity_quarter_end"] = make_date_cell(
                    day
                ), make_date_cell(day)
                row["abn"] = maybe_replace(
                    row["abn"], [None, "", " ", f" 0{code} ", f"\t0{code}", code], 0.05
                )
                row["institution_name"] = maybe_replace(
                    f"Bank {code}", [None, " ", " Bank A", "bank 4", "Bank 8"], 0.01
                )
                row["source_file"] = f"delivery-{rng.randrange(300)}.xlsx"
                rows.append(row)
        rng.shuffle(rows)
        return rows

    def make_sheet_rows(days, columns):
        rows = [
            {
                "period_raw": make_date_cell(day),
                **{column: make_number_cell() for column in columns},
            }
            for day in drop_or_duplicate(days)
        ]
        return [*rows, rows[3], {}]

    detail_rows = []
    register_rows = []
    block_rows = []
    for workbook_name in ["national", "north", "south", "west"]:
        for sheet in {"south": ["Data2"], "west": ["Notes"]}.get(
            workbook_name, ["Data1", "Data2", "Notes"]
        ):
            header_ids = [
                "Series ID",
                "S1",
                "S2",
                "S3",
                " S1 ",
                None,
                " ",
                "S4",
                "S5",
                "Series ID",
            ]
            measures = [
                "",
                "Index",
                "Quarterly change",
                "Contribution",
                "Contribution",
                "",
                "",
                "index",
                "Index",
            ]
            descriptions = [
                maybe_replace(
                    f"{measure} ;  All items ; Here ;", [None, "Index;;", "Index"]
                )
                for measure in measures
            ]
            units = [
                "Unit",
                *(
                    maybe_replace(unit, [None, " "])
                    for unit in ["Index Numbers", " Percent", "Index Points"]
                ),
            ]
            rows = {1: descriptions, 2: units, 7: ["17777"], 10: header_ids}
            for row_no, day in enumerate(
                (
                    drop_or_duplicate(label_dates)
                    if (workbook_name, sheet) != ("north", "Notes")
                    else []
                ),
                start=11,
            ):
                rows[row_no] = maybe_replace(
                    [
                        make_date_cell(day),
                        *(
                            make_number_cell(0.4)
                            for _ in range(maybe_replace(9, [2, 12]))
                        ),
                    ],
                    [[]],
                    0.02,
                )
            if workbook_name == "south":
                del rows[1]
            detail_rows += [
                {"workbook": workbook_name, "sheet": sheet, "row_no": n, "cells": cells}
                for n, cells in rows.items()
            ]
            for series_ids in [
                ["S1", "S1", None],
                ["S2", "S3", "GONE"],
                ["S1", " S4"],
                [],
            ]:
                start, end = sorted(rng.sample(label_dates, 2))
                expected_coverage = {
                    "expected_start": start,
                    "expected_end": end,
                    "expected_count": rng.randrange(28, 36),
                }
                common_fields = {
                    "workbook": maybe_replace(workbook_name, ["east"]),
                    "sheet": sheet,
                    "metric": rng.choice(METRICS),
                }
                register_rows.append(
                    common_fields | expected_coverage | {"series_ids": series_ids}
                )
                first_col = rng.randrange(1, 8)
                block_rows.append(
                    common_fields
                    | {
                        "first_col": first_col,
                        "last_col": first_col + rng.randrange(-1, 4),
                    }
                )

    codes = ["A", "A", "a", "B", "C", " ", "SILENT", "UNKNOWN", " A", "", None]
    selections = [
        {
            "selection_id": selection_id,
            "bank_codes": maybe_replace(
                rng.choices(codes, k=rng.randrange(5)), [None], 0.15
            ),
            "calendar_year": maybe_replace(
                None, [0, 2012, 2013, 2021, 2026, 2026, 2027, 20261, 202603], 0.35
            ),
            "year_quarter": maybe_replace(
                None,
                ["2026 Q1", "2026 Q1", "2013 Q4", "2021 Q1", "2026 q1", "2026", ""],
                0.3,
            ),
            "year_month": maybe_replace(
                None,
                ["2026-03", "2026-02", "2021-02", "2012-12", "2026-3", "2026 Q1", ""],
                0.3,
            ),
        }
        for selection_id in range(300)
    ]

    files = {f"file {i}+%41.xlsx": rng.randbytes(i) for i in range(12)}
    manifest = [
        {"file_name": name, "kind": "rates", "sheet": sheet_name, "cell_range": "A1:B2"}
        | {
            "sha256": maybe_replace(
                digest, [None, None, digest.upper(), f" {digest}", "stale"], 0.6
            )
        }
        for name in [*list(files)[:9], "absent.xlsx"]
        for sheet_name in ["Data1", "Data2"]
        for digest in [hashlib.sha256(files.get(name, b"")).hexdigest()]
    ]

    quarterly_columns = [*CAPITAL_AMOUNTS.values(), *CAPITAL_RATIOS, *LIQUIDITY_RATIOS]
    return write_tables(
        base_dir,
        bank_mapping=[
            dict(zip(["bank_code", "bank_abn", "bank_name"], row)) for row in MAPPING
        ],
        raw_bank_monthly=make_panel_rows(
            monthly_row, month_ends, MONTHLY_AMOUNTS.values()
        ),
        raw_bank_quarterly=make_panel_rows(
            quarterly_row, quarter_ends, quarterly_columns
        ),
        raw_rates=make_sheet_rows(
            month_ends, ["mm_target", "mm_interbank", "mm_bill_3m"]
        ),
        raw_cpi_monthly=make_sheet_rows(
            [day.replace(day=1) for day in month_ends[-50:]],
            ["index_all", "yoy_all", "mom_all"],
        ),
        raw_cpi_quarterly=make_sheet_rows(label_dates, ["index_all", "qoq_all"]),
        raw_cpi_detail=detail_rows,
        series_register=drop_or_duplicate(register_rows),
        sheet_blocks=drop_or_duplicate(block_rows),
        report_selections=selections,
        workbook_files=[
            {"file_name": name, "content": content} for name, content in files.items()
        ],
        source_manifest=drop_or_duplicate(manifest),
    )
