"""Tests for incremental batch and streaming fact loads: reruns, late-arriving rows and restarts."""

import random
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerstar.layout import FACT_COLUMNS
from ledgerstar.operators import mart
from ledgerstar.operators.mart import Mart
from ledgerstar.operators.publishing import QUARANTINE_PATH
from ledgerstar.plans import facts, reports, warehouse
from ledgerstar.streaming import deliveries
from tests.comparison import assert_matches_sql_definition
from tests.tables import (
    add_rows,
    mapping_rows,
    monthly_row,
    quarterly_row,
    rate_row,
    write_tables,
)


def test_append_is_atomic_and_idempotent_per_source_file(spark, tmp_path):
    first_batch = [
        monthly_row("A", "2026-01-31", "2026-02-01", source_file="good"),
        monthly_row("A", "2026-02-28", source_file="faulty"),
        monthly_row("A", "2026-03-31", source_file="faulty", assets=None),
    ]
    # The January row has an earlier load timestamp than the stored row, but still conflicts with the existing key.
    second_batch = [
        monthly_row("A", "2026-01-31", "2025-01-01", source_file="clashing"),
        monthly_row("A", "2026-04-30", source_file="clashing"),
        monthly_row("A", "2026-05-31", source_file="later"),
    ]
    data_dir = write_tables(
        tmp_path, bank_mapping=mapping_rows("A"), raw_bank_monthly=first_batch
    )

    def run_append():
        results = warehouse.checked_fact_append(
            spark, data_dir, str(tmp_path)
        ).collect()
        return {row.source_file: (row.verdict, row.stored_rows) for row in results}

    expected = {"good": ("ACCEPTED", 1), "faulty": ("REFUSED", 0)}
    assert run_append() == expected
    add_rows(data_dir, "raw_bank_monthly", second_batch)
    assert run_append() == expected | {
        "clashing": ("REFUSED", 0),
        "later": ("ACCEPTED", 1),
    }
    stored_rows = Mart(spark, str(tmp_path)).fact("fact_bank_monthly").collect()
    assert sorted(row.report_date for row in stored_rows) == [
        date(2026, 1, 31),
        date(2026, 5, 31),
    ]


def test_append_accepts_file_with_new_rows_and_rejects_file_with_modified_rows(
    spark, tmp_path
):
    def run_append(name, rows):
        data_dir = write_tables(
            tmp_path / name, bank_mapping=mapping_rows("A"), raw_bank_monthly=rows
        )
        results = warehouse.checked_fact_append(
            spark, data_dir, str(tmp_path)
        ).collect()
        return {
            row.source_file: (row.verdict, row.staged_rows, row.stored_rows)
            for row in results
        }

    january = monthly_row("A", "2026-01-31", source_file="grown")
    march = monthly_row("A", "2026-03-31", source_file="edit")
    run_append("first", [january, march])
    resent_rows = [
        january,
        monthly_row("A", "2026-02-28", source_file="grown"),
        march | {"assets": "100.0001"},
    ]
    assert run_append("second", resent_rows) == {
        "grown": ("ACCEPTED", 2, 2),
        "edit": ("REFUSED", 1, 1),
    }
    stored_rows = Mart(spark, str(tmp_path)).fact("fact_bank_monthly").collect()
    assert sorted(
        (row.report_date.month, row.assets_million) for row in stored_rows
    ) == [(1, 100), (2, 100), (3, 100)]


def test_interrupted_merge_preserves_snapshot_and_rerun_is_idempotent(
    spark, tmp_path, stop_once
):
    rows = [
        monthly_row("A", "2025-10-31"),
        monthly_row("A", "2025-11-30"),
        monthly_row("A", "2025-10-31", "2026-01-01", assets="100.0001"),
        monthly_row("A", "2025-11-30", "2026-01-02"),
        monthly_row("A", "2025-11-30", "2026-01-03", assets="n/a"),
        monthly_row("A", "2025-12-31", "2026-01-04"),
        monthly_row("A", "2025-12-30", "2026-01-05"),
    ]
    data_dir = write_tables(
        tmp_path, bank_mapping=mapping_rows("A"), raw_bank_monthly=rows
    )

    def read_fact_rows():
        return sorted(
            Mart(spark, str(tmp_path))
            .fact("fact_bank_monthly", with_lineage=True)
            .collect()
        )

    stop_once(mart, "adopted/batch=0")
    with pytest.raises(ConnectionError):
        warehouse.refresh_monthly_fact(spark, data_dir, str(tmp_path))
    assert [row.assets_million for row in read_fact_rows()] == [100, 100]

    merged_rows = sorted(
        warehouse.refresh_monthly_fact(spark, data_dir, str(tmp_path)).collect()
    )
    assert [row.change_kind for row in merged_rows] == [
        "UPDATED",
        "UNCHANGED",
        "INSERTED",
    ]
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/mart/revisions/batch=1/fact=fact_bank_monthly/{QUARANTINE_PATH}"
    )
    assert sorted(row.reason for row in quarantine_df.collect()) == [
        "BAD_NUMBER",
        "NOT_PERIOD_END",
    ]

    stored_rows = read_fact_rows()
    assert (
        sorted(warehouse.refresh_monthly_fact(spark, data_dir, str(tmp_path)).collect())
        == merged_rows
    )
    assert read_fact_rows() == stored_rows


def test_reports_reflect_each_restatement_and_read_only_latest_revision_per_month(
    spark, tmp_path
):
    rows = [
        monthly_row(code, day) for code in "AB" for day in ["2026-06-30", "2026-07-31"]
    ]
    data_dir = write_tables(
        tmp_path, bank_mapping=mapping_rows("A", "B"), raw_bank_monthly=rows
    )
    facts.fact_bank_monthly(spark, data_dir, str(tmp_path))
    for day, assets in [(1, 8900), (2, 6900)]:
        add_rows(
            data_dir,
            "raw_bank_monthly",
            [monthly_row("A", "2026-07-31", f"2026-08-0{day}", assets=str(assets))],
        )
        warehouse.refresh_monthly_fact(spark, data_dir, str(tmp_path))
        report_rows = reports.overview_report(spark, data_dir, str(tmp_path)).collect()
        assert (
            "card",
            None,
            date(2026, 7, 31),
            "total_assets",
            (assets + 100) / 1000,
        ) in report_rows
    revisions = warehouse.snapshot_revisions(spark, data_dir, str(tmp_path)).collect()
    assert [row.net_revision_million for row in revisions if row.revised_rows] == [6800]
    input_files = Mart(spark, str(tmp_path)).fact("fact_bank_monthly").inputFiles()
    revision_files = [path for path in input_files if "revisions" in path]
    assert revision_files and all(
        "/batch=1/" in path and "=2026-07-31/" in path for path in revision_files
    )


def test_readers_see_previous_model_until_refresh_is_committed(
    spark, tmp_path, stop_once
):
    data_dir = write_tables(
        tmp_path,
        bank_mapping=mapping_rows("A"),
        raw_bank_monthly=[
            monthly_row("A", "2025-11-30"),
            monthly_row("A", "2025-12-31", "2026-01-20"),
        ],
        raw_bank_quarterly=[
            quarterly_row("A", "2025-09-30"),
            quarterly_row("A", "2025-09-30", "2026-01-20", lcr_ratio=None),
        ],
        raw_rates=[rate_row("2025-11-30"), rate_row("2025-12-31")],
    )

    def get_model_state():
        snapshot = Mart(spark, str(tmp_path))
        is_restated = snapshot.fact("fact_bank_quarterly").first().lcr_ratio is None
        return [snapshot.fact(name).count() for name in FACT_COLUMNS], is_restated

    stop_once(mart, "adopted/batch=0")
    with pytest.raises(ConnectionError):
        warehouse.refresh_analysis_model(spark, data_dir, str(tmp_path))
    assert (
        get_model_state() == ([1, 1, 1, 0], False)
        and (tmp_path / "reports/refreshes/batch=0").exists()
    )

    assert sorted(
        warehouse.refresh_analysis_model(spark, data_dir, str(tmp_path)).collect()
    ) == [
        ("fact_bank_monthly", date(2025, 11, 30), 1, 1, 0, 0, 0, 0),
        ("fact_bank_monthly", date(2025, 12, 31), 0, 1, 1, 0, 0, 0),
        ("fact_bank_quarterly", date(2025, 9, 30), 1, 1, 0, 1, 1, 2),
        ("fact_macro_monthly", date(2025, 11, 30), 1, 1, 0, 0, 3, 3),
        ("fact_macro_monthly", date(2025, 12, 31), 0, 1, 1, 0, 0, 3),
    ]
    assert get_model_state() == ([2, 1, 2, 0], True)
    warehouse.refresh_analysis_model(spark, data_dir, str(tmp_path))
    assert [batch_dir.name for batch_dir in (tmp_path / "mart/adopted").iterdir()] == [
        "batch=1"
    ]


@pytest.mark.parametrize(
    "stream",
    [
        deliveries.stream_workbook_intake,
        deliveries.stream_monthly_totals,
        deliveries.stream_load_quality,
    ],
)
def test_stream_without_input_files_returns_no_rows_and_cleans_up_scratch_dirs(
    spark, tmp_path, stream
):
    add_rows(tmp_path / "data", "bank_mapping", mapping_rows("A"))
    for table in ["workbook_files", "raw_bank_monthly", "raw_bank_quarterly"]:
        (tmp_path / f"data/{table}.parquet").mkdir()
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.iterdir())

    empty_df = stream(spark, f"{tmp_path}/data", str(tmp_path))
    assert (
        empty_df.isEmpty()
        and empty_df.dtypes
        == stream(spark, write_tables(tmp_path), str(tmp_path)).dtypes
    )
    assert set(checkpoint_dir.iterdir()) == existing_dirs


def split_into_random_batches(data_dir, table, num_batches):
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    random.Random(1).shuffle(rows)
    return [rows[offset::num_batches] for offset in range(num_batches)]


def test_load_quality_counts_each_row_once_when_batch_is_replayed(
    spark, messy_dir, tmp_path
):
    (mapping,) = split_into_random_batches(messy_dir, "bank_mapping", 1)
    first_batch, second_batch = split_into_random_batches(
        messy_dir, "raw_bank_quarterly", 2
    )
    data_dir = write_tables(
        tmp_path, bank_mapping=mapping, raw_bank_quarterly=first_batch
    )
    deliveries.stream_load_quality(spark, data_dir, f"{tmp_path}/finished")

    # Omit the commit log from the copy to simulate a crash between writing a batch and committing it.
    shutil.copytree(
        tmp_path / "finished",
        tmp_path / "stopped",
        ignore=shutil.ignore_patterns("commits"),
    )
    add_rows(data_dir, "raw_bank_quarterly", second_batch)
    counts_df = deliveries.stream_load_quality(spark, data_dir, f"{tmp_path}/stopped")
    assert_matches_sql_definition(counts_df, "stream_load_quality", messy_dir)
