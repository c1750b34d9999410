"""Builders for small raw tables and workbooks. All institutions and values are synthetic."""

import io
import itertools
import re
import zipfile
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerstar import layout

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}
RAW_TABLES = [
    "bank_mapping",
    "raw_bank_monthly",
    "raw_bank_quarterly",
    "raw_rates",
    "raw_cpi_monthly",
    "raw_cpi_quarterly",
    "raw_cpi_detail",
    "series_register",
    "sheet_blocks",
    "workbook_files",
    "source_manifest",
    "report_selections",
]
ROW_IDS = itertools.count(1)


def add_rows(data_dir: Path | str, table: str, rows: Sequence[Mapping]) -> None:
    """Append a Parquet file to a raw table to simulate an incremental load."""
    fields = (field.split() for field in getattr(layout, table.upper()).split(", "))
    schema = pa.schema({name: ARROW_TYPES[data_type] for name, data_type in fields})
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), schema),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(base_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all raw tables and return the data directory. Tables not in ``tables`` are written empty."""
    for table in RAW_TABLES:
        add_rows(base_dir / "data", table, tables.get(table, []))
    return str(base_dir / "data")


def serial(day: str | date) -> str:
    return str((date.fromisoformat(str(day)) - date(1899, 12, 30)).days)


def mapping_rows(*codes: str) -> list[dict]:
    """Build valid bank mapping rows in which bank ``X`` has ABN ``0X``."""
    return [
        {"bank_code": code, "bank_abn": f"0{code}", "bank_name": f"Bank {code}"}
        for code in codes
    ]


def _panel_row(code: str, day: str | date, loaded: str) -> dict:
    return {
        "row_id": next(ROW_IDS),
        "source_file": "delivery.xlsx",
        "loaded_at": datetime.fromisoformat(loaded).replace(tzinfo=UTC),
        "period": serial(day),
        "abn": f"0{code}",
        "institution_name": f"Bank {code}",
    }


def monthly_row(
    code: str, day: str | date, loaded: str = "2025-01-01", **cells: object
) -> dict:
    """Build a valid raw monthly row with amounts of 100, unless overridden by ``cells``."""
    return (
        _panel_row(code, day, loaded)
        | dict.fromkeys(layout.MONTHLY_AMOUNTS.values(), "100")
        | cells
    )


def quarterly_row(
    code: str, day: str | date, loaded: str = "2025-01-01", **cells: object
) -> dict:
    """Build a valid raw quarterly row with amounts of 100 and ratios of 0.1, unless overridden by ``cells``."""
    amounts = dict.fromkeys(layout.CAPITAL_AMOUNTS.values(), "100")
    ratios = dict.fromkeys([*layout.CAPITAL_RATIOS, "lcr_ratio", "nsfr_ratio"], "0.1")
    return (
        _panel_row(code, day, loaded)
        | {"entity_quarter_end": serial(day)}
        | amounts
        | ratios
        | cells
    )


def rate_row(
    day: str,
    target: str | None = "1",
    interbank: str | None = "1",
    bill: str | None = "1",
) -> dict:
    return {
        "period_raw": serial(day),
        "mm_target": target,
        "mm_interbank": interbank,
        "mm_bill_3m": bill,
    }


def column_letters(column_no: int) -> str:
    return (
        column_letters((column_no - 1) // 26) + chr(ord("A") + (column_no - 1) % 26)
        if column_no
        else ""
    )


def workbook(sheets: Mapping[str, Sequence[Sequence[str | None]]]) -> bytes:
    """Build an .xlsx file with the given rows starting at cell A1, cycling through the cell storage formats."""
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_uri = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    package_xmlns = (
        'xmlns="http://schemas.openxmlformats.org/package/2006/relationships"'
    )
    shared_strings = []

    def render_cell(row: int, column: int, text: str) -> str:
        ref_attr = f'r="{column_letters(column)}{row}"'
        variant = (row + column) % 3
        if re.fullmatch(r"[0-9.E+-]+", text):
            return f"<c {ref_attr}>{'<f>A1*1</f>' if variant == 0 else ''}<v>{text}</v></c>"
        if text.startswith("#"):
            return f'<c {ref_attr} t="e"><v>{escape(text)}</v></c>'
        runs = f"<r><t>{escape(text[:2])}</t></r><r><t>{escape(text[2:])}</t></r><rPh><t>hint</t></rPh>"
        if variant == 0:
            return f'<c {ref_attr} t="inlineStr"><is>{runs}</is></c>'
        shared_strings.append(runs if variant == 1 else f"<t>{escape(text)}</t>")
        return f'<c {ref_attr} t="s"><v>{len(shared_strings) - 1}</v></c>'

    parts = {}
    sheets_xml = ""
    rels_xml = f'<Relationship Id="s" Type="{rels_uri}/sharedStrings" Target="/xl/strings.xml"/>'
    for sheet_id, (name, rows) in enumerate(sheets.items(), start=1):
        rows_xml = ""
        for row_no, row in enumerate(rows, start=1):
            cells = "".join(
                render_cell(row_no, column, text)
                for column, text in enumerate(row, 1)
                if text is not None
            )
            rows_xml += f'<row r="{row_no}">{cells}</row>' if cells else ""
        # Worksheet parts are numbered in reverse sheet order and declare a dimension that is too small.
        target = f"worksheets/sheet{len(sheets) + 1 - sheet_id}.xml"
        parts[f"xl/{target}"] = (
            f'<worksheet {main_xmlns}><dimension ref="A1"/><sheetData>{rows_xml}</sheetData></worksheet>'
        )
        sheets_xml += (
            f'<sheet name={quoteattr(name)} sheetId="{sheet_id}" r:id="r{sheet_id}"/>'
        )
        rels_xml += f'<Relationship Id="r{sheet_id}" Type="{rels_uri}/worksheet" Target="{target}"/>'
    parts["xl/strings.xml"] = (
        f"<sst {main_xmlns}>{''.join(f'<si>{string}</si>' for string in shared_strings)}</sst>"
    )
    parts["xl/workbook.xml"] = (
        f'<workbook {main_xmlns} xmlns:r="{rels_uri}"><sheets>{sheets_xml}</sheets></workbook>'
    )
    parts["xl/_rels/workbook.xml.rels"] = (
        f"<Relationships {package_xmlns}>{rels_xml}</Relationships>"
    )
    workbook_rel = f'<Relationship Id="b" Type="{rels_uri}/officeDocument" Target="xl/workbook.xml"/>'
    parts["_rels/.rels"] = (
        f"<Relationships {package_xmlns}>{workbook_rel}</Relationships>"
    )

    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
