"""Tests for bank fact version history, incremental staging and post-load reconciliation."""

import random
from dataclasses import replace
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from ledgerstar.layout import MONTH, MONTHLY_AMOUNTS, Span
from ledgerstar.operators import history, mart
from ledgerstar.operators.mart import Mart
from ledgerstar.plans import loads, revisions, warehouse
from tests.comparison import assert_same_rows
from tests.tables import (
    add_rows,
    mapping_rows,
    monthly_row,
    quarterly_row,
    rate_row,
    serial,
    write_tables,
)
from tests.test_model_checks import MONTHS, RELEASE, write_valid_tables

MONTHLY_FACT_TABLE = "fact_bank_monthly"


def parse_utc_timestamp(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def test_late_arriving_row_promotes_duplicate_to_version_and_as_of_reads_skip_raw_tables(
    spark, tmp_path
):
    def make_october_row(loaded_at, **cells):
        return monthly_row("A", "2025-10-31", loaded_at, **cells)

    def collect_versions():
        rows = (
            loads.fact_version_history(spark, data_dir, str(tmp_path))
            .orderBy("table_name", "version_no")
            .collect()
        )
        intervals = [
            [
                ts and f"{ts.astimezone(UTC):%m-%d}"
                for ts in (row.valid_from, row.valid_to)
            ]
            for row in rows
        ]
        return [
            (row.version_no, *interval, row.changed_columns)
            for row, interval in zip(rows, intervals)
        ]

    monthly_rows = [
        make_october_row("2025-11-01"),
        make_october_row("2025-12-01"),
        make_october_row("2026-02-01", loans="1"),
        make_october_row("2026-02-01", loans="2"),
    ]
    quarterly_rows = [
        quarterly_row("A", "2025-09-30", f"2026-0{n}-01", lcr_ratio=lcr)
        for n, lcr in [(1, None), (2, ""), (3, "1")]
    ]
    data_dir = write_tables(
        tmp_path,
        bank_mapping=mapping_rows("A", "A"),
        raw_bank_monthly=monthly_rows,
        raw_bank_quarterly=quarterly_rows,
    )
    quarterly_versions = [(1, "01-01", "03-01", ""), (2, "03-01", None, "lcr_ratio")]
    assert collect_versions() == [
        (1, "11-01", "02-01", ""),
        (2, "02-01", None, "loans_million"),
        *quarterly_versions,
    ]

    add_rows(
        data_dir,
        "raw_bank_monthly",
        [
            make_october_row("2025-11-15", deposits="7", assets="100.0001"),
            make_october_row("2026-03-01", loans=None),
        ],
    )
    changed_columns = "assets_million,deposits_million"
    expected = [
        (1, "11-01", "11-15", ""),
        (2, "11-15", "12-01", changed_columns),
        (3, "12-01", "02-01", changed_columns),
    ]
    assert (
        collect_versions()
        == [*expected, (4, "02-01", None, "loans_million"), *quarterly_versions]
        == collect_versions()
    )
    assert sorted(
        batch_dir.name for batch_dir in (tmp_path / "mart/adopted").iterdir()
    ) == ["batch=0", "batch=1"]

    def read_as_of(cutoff):
        fact_df = loads.fact_as_of(
            spark, "no such folder", str(tmp_path), cutoff=parse_utc_timestamp(cutoff)
        )
        return [
            tuple(row)
            for row in fact_df.select("loans_million", "deposits_million").collect()
        ]

    cutoffs = [
        "2025-11-01",
        "2025-11-15",
        "2025-11-15T00:00:01",
        "2026-02-01",
        "2027-01-01",
    ]
    assert list(map(read_as_of, cutoffs)) == [
        [],
        [(100, 100)],
        [(100, 7)],
        [(100, 100)],
        [(2, 100)],
    ]


def test_hot_key_versions_across_time_ranges_match_sequential_scan(spark):
    rng = random.Random(0)
    start = parse_utc_timestamp("2026-01-01")
    rows = [
        (
            rng.choice("AAAB"),
            start + timedelta(minutes=rng.randrange(3000)),
            row_id,
            Decimal(rng.random() < 0.03),
        )
        for row_id in range(3000)
    ]
    expected = []
    for code in "AB":
        latest_by_timestamp = {
            ts: (row_id, value) for bank, ts, row_id, value in rows if bank == code
        }
        sorted_rows = [
            (ts, *latest_by_timestamp[ts]) for ts in sorted(latest_by_timestamp)
        ]
        version_rows = [
            row
            for row, previous in zip(sorted_rows, [(None,) * 3, *sorted_rows])
            if row[2] != previous[2]
        ]
        end_times = [*(row[0] for row in version_rows[1:]), None]
        expected += [
            (code, version_no, row[1], valid_to)
            for version_no, (row, valid_to) in enumerate(
                zip(version_rows, end_times), start=1
            )
        ]

    df = spark.createDataFrame(
        rows, "bank_code string, loaded_at timestamp, row_id long, value decimal(20,4)"
    )
    df = df.selectExpr(
        "*",
        "DATE '2025-12-31' report_date",
        "'f' source_file",
        *[f"value {column}" for column in MONTHLY_AMOUNTS],
    )
    versions_df = history.number_versions(df, MONTHLY_FACT_TABLE).dropna(
        subset="version_no"
    )
    assert len(expected) > 50
    assert_same_rows(
        versions_df.select("bank_code", "version_no", "row_id", "valid_to").collect(),
        expected,
    )


def test_valid_model_passes_acceptance_after_rebuild_and_refresh(spark, tmp_path):
    data_dir = write_valid_tables(tmp_path)
    april = date(2026, 4, 30)
    release = replace(RELEASE, calendar_end=date(2026, 6, 30))
    warehouse.rebuild_analysis_model(spark, data_dir, str(tmp_path), release)
    add_rows(
        data_dir,
        "raw_bank_monthly",
        [monthly_row(code, april, "2026-05-20") for code in "AB"],
    )
    add_rows(data_dir, "raw_rates", [rate_row(str(april))])
    add_rows(
        data_dir,
        "raw_cpi_monthly",
        [{"period_raw": serial("2026-04-01"), "index_all": "100", "mom_all": "0"}],
    )
    warehouse.refresh_analysis_model(spark, data_dir, str(tmp_path), release=release)

    period_ranges = {
        name: Span(getattr(release, name).first, april, MONTH)
        for name in ("bank_months", "rate_months", "cpi_months")
    }
    check_results = warehouse.model_acceptance_run(
        spark, data_dir, str(tmp_path), replace(release, **period_ranges)
    ).collect()
    assert (
        check_results and [row for row in check_results if row.status == "FAIL"] == []
    )
    assert (
        Mart(spark, str(tmp_path)).fact("fact_macro_monthly").count() == len(MONTHS) + 1
    )


def test_loads_are_atomic_and_reconciliation_detects_modified_value(
    spark, tmp_path, stop_once
):
    monthly_rows = [
        monthly_row("A", "2025-10-31"),
        monthly_row("A", "2025-10-31", "2026-01-01", assets="101"),
        monthly_row("A", "2025-11-30", "2026-04-30T23:59:59"),
        monthly_row("A", "2025-11-29", "2026-02-01"),
        monthly_row("A", "2025-11-30", "2026-02-01", loans="n/a"),
    ]
    rate_rows = [rate_row("2025-10-31"), rate_row("2025-11-30"), rate_row("2025-11-30")]
    data_dir = write_tables(
        tmp_path,
        bank_mapping=mapping_rows("A"),
        raw_bank_monthly=monthly_rows,
        raw_rates=rate_rows,
    )

    def reconcile():
        report = loads.reconcile_each_load(spark, data_dir, str(tmp_path)).collect()
        assert len(report) == 12
        return {
            (row.load_no, row.table_name): row[2:]
            for row in report
            if row.table_name.endswith("monthly")
        }

    stop_once(mart, "adopted/batch=0")
    with pytest.raises(ConnectionError):
        reconcile()
    data_mart = Mart(spark, str(tmp_path))
    assert [
        df.count()
        for df in (
            data_mart.staged("stage_bank_monthly"),
            data_mart.fact(MONTHLY_FACT_TABLE),
        )
    ] == [1, 1]

    expected = {
        (1, name): (1, 1, 0, 0, 0, 0, "PASS")
        for name in (MONTHLY_FACT_TABLE, "fact_macro_monthly")
    }
    expected |= {
        (load_no, MONTHLY_FACT_TABLE): (4, 2, 2, 0, 1, 1, "PASS") for load_no in (2, 3)
    }
    expected |= {
        (load_no, "fact_macro_monthly"): (3, 1, 2, 0, 2, 0, "PASS")
        for load_no in (2, 3)
    }
    assert reconcile() == expected

    # Simulate corruption: change a stored amount by the smallest increment and delete the file's checksum.
    (file,) = (
        tmp_path
        / f"mart/revisions/batch=1/fact={MONTHLY_FACT_TABLE}/report_date=2025-11-30"
    ).glob("*.parquet")
    table = pq.ParquetFile(file).read()
    modified_loans = pc.add(table["loans_million"], pa.scalar(Decimal("0.0001"))).cast(
        table["loans_million"].type
    )
    table = table.set_column(
        table.column_names.index("loans_million"), "loans_million", modified_loans
    )
    pq.write_table(table, file, use_deprecated_int96_timestamps=True)
    file.with_name(f".{file.name}.crc").unlink()
    assert reconcile() == expected | {
        (3, MONTHLY_FACT_TABLE): (4, 2, 3, 1, 1, 1, "FAIL")
    }
