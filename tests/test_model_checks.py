"""Tests that a small valid model passes every data quality check and each injected fault fails the expected one."""

import shutil
from datetime import date
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerstar.layout import MONTH, QUARTER, Release, Span
from ledgerstar.plans import (
    bank_audits,
    fact_checks,
    facts,
    staging,
    staging_checks,
    warehouse,
)
from tests.tables import (
    mapping_rows,
    monthly_row,
    quarterly_row,
    rate_row,
    serial,
    write_tables,
)

MONTHS = ["2026-01-31", "2026-02-28", "2026-03-31"]
RELEASE = Release(
    calendar_start=date(2026, 1, 1),
    calendar_end=date(2026, 3, 31),
    bank_months=Span(date(2026, 1, 31), date(2026, 3, 31), MONTH),
    bank_quarters=Span(date(2026, 3, 31), date(2026, 3, 31), QUARTER),
    rate_months=Span(date(2026, 1, 31), date(2026, 3, 31), MONTH),
    cpi_months=Span(date(2026, 2, 28), date(2026, 3, 31), MONTH),
    cpi_quarters=Span(date(2025, 12, 31), date(2026, 3, 31), QUARTER),
    cpi_mom_start=date(2026, 3, 31),
    cpi_yoy_start=date(2027, 2, 28),
)


def write_valid_tables(base_dir):
    sheet_rows = {
        1: [None, "Index ; All items ; Here ;"],
        2: [None, "Index Numbers"],
        10: ["Series ID", "S1"],
        11: [serial("2025-12-01"), "100"],
        12: [serial("2026-03-01"), "99"],
    }
    return write_tables(
        base_dir,
        bank_mapping=mapping_rows("A", "B"),
        raw_bank_monthly=[
            monthly_row(code, month) for code in "AB" for month in MONTHS
        ],
        raw_bank_quarterly=[quarterly_row(code, "2026-03-31") for code in "AB"],
        raw_rates=[rate_row(month) for month in MONTHS],
        raw_cpi_monthly=[
            {"period_raw": serial("2026-02-01"), "index_all": "100"},
            {"period_raw": serial("2026-03-01"), "index_all": "100", "mom_all": "0"},
        ],
        raw_cpi_quarterly=[
            {"period_raw": serial("2025-12-01"), "index_all": "100"},
            {"period_raw": serial("2026-03-01"), "index_all": "99", "qoq_all": "-1"},
        ],
        raw_cpi_detail=[
            {"workbook": "national", "sheet": "Data1", "row_no": row_no, "cells": cells}
            for row_no, cells in sheet_rows.items()
        ],
    )


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_valid_tables(tmp_path_factory.mktemp("sound"))


@pytest.fixture(scope="module")
def built(spark, data, tmp_path_factory):
    warehouse_dir = tmp_path_factory.mktemp("warehouse")
    warehouse.rebuild_analysis_model(spark, data, str(warehouse_dir), RELEASE)
    return warehouse_dir


@pytest.fixture
def damaged(spark, built, tmp_path):
    """Return a factory that copies the valid warehouse, transforms one table and returns the copy's path."""

    def inject_fault(table, transform):
        copy_dir = tmp_path / "damaged"
        shutil.copytree(
            built, copy_dir, ignore=shutil.ignore_patterns(table.split("/")[1])
        )
        transform(spark.read.parquet(f"{built}/{table}")).write.parquet(
            f"{copy_dir}/{table}"
        )
        return str(copy_dir)

    return inject_fault


def get_failed_checks(report_df):
    return {
        row.check_name: row.actual_count
        for row in report_df.collect()
        if row.status == "FAIL"
    }


def test_valid_model_passes_all_stored_reports(spark, built):
    reports = {
        path.name: spark.read.parquet(str(path))
        for path in (built / "reports").iterdir()
    }
    assert {
        name: {row.status for row in report_df.collect()} - {"INFO"}
        for name, report_df in reports.items()
    } == {
        "grain_audit": {"PASS"},
        "trial_join_monthly": {"PASS"},
        "trial_join_quarterly": {"PASS"},
        "calendar_audit": {"PASS"},
        "date_key_coverage": {"PASS"},
        "check_fact_bank_monthly": {"PASS"},
        "check_fact_bank_quarterly": {"PASS"},
        "check_macro_facts": {"PASS"},
        "reconcile_stage_to_fact": {"PASS"},
        "relationship_audit": {"PASS"},
        "star_join_audit": {"PASS"},
        "model_inventory": {"PASS"},
    }


@pytest.mark.parametrize(
    "job",
    [
        staging_checks.check_stage_banks,
        staging_checks.check_stage_series,
        staging_checks.check_stage_cpi_detail,
        staging_checks.date_key_coverage,
        fact_checks.check_fact_bank_monthly,
        fact_checks.check_fact_bank_quarterly,
        fact_checks.bank_fact_history,
        fact_checks.check_macro_facts,
    ],
)
def test_valid_tables_pass_checks(spark, data, job):
    assert {row.status for row in job(spark, data, release=RELEASE).collect()} - {
        "INFO"
    } == {"PASS"}


def test_schema_audit_detects_missing_columns_and_type_changes(spark, data, tmp_path):
    shutil.copytree(
        data,
        tmp_path / "data",
        ignore=shutil.ignore_patterns("bank_mapping.parquet", "raw_rates.parquet"),
    )
    rates = pq.read_table(f"{data}/raw_rates.parquet")
    pq.write_table(rates.drop_columns("mm_target"), tmp_path / "data/raw_rates.parquet")
    drifted_mapping = pa.table(
        {
            "bank_code": ["A", None],
            "bank_abn": [1, 2],
            "bank.name": ["Bank A", "Bank B"],
        }
    )
    pq.write_table(drifted_mapping, tmp_path / "data/bank_mapping.parquet")
    audit_rows = bank_audits.raw_schema_audit(spark, f"{tmp_path}/data").collect()
    assert [row[1:] for row in audit_rows if row.table_name == "bank_mapping"] == [
        ("bank_code", "string", "string", 2, 1, "PASS"),
        ("bank_abn", "bigint", "string", 2, 0, "FAIL"),
        ("bank_name", None, "string", 2, 2, "FAIL"),
        ("bank.name", "string", None, 2, 0, "INFO"),
    ]
    others = [row for row in audit_rows if row.table_name != "bank_mapping"]
    assert [row for row in others if row.status != "PASS"] == [
        ("raw_rates", "mm_target", None, "string", 3, 3, "FAIL")
    ]
    assert len({row.table_name for row in others}) == 11
    assert (
        "raw_bank_monthly",
        "footnote",
        "string",
        "string",
        6,
        6,
        "PASS",
    ) in audit_rows


def test_acceptance_run_validates_current_stored_model(spark, data, built, damaged):
    copy_dir = damaged(
        "core/dim_date", lambda df: df.withColumn("month_name", F.upper("month_name"))
    )
    results = warehouse.model_acceptance_run(spark, data, copy_dir, RELEASE).collect()
    assert [row for row in results if row.status == "FAIL"] == [
        ("calendar_audit", "label_mismatches", 90, "FAIL", False)
    ]
    assert not any(row.model_accepted for row in results)

    spark.read.parquet(f"{built}/core/dim_date").write.mode("overwrite").parquet(
        f"{copy_dir}/core/dim_date"
    )
    assert all(
        row.model_accepted
        for row in warehouse.model_acceptance_run(
            spark, data, copy_dir, RELEASE
        ).collect()
    )
    assert spark.read.parquet(
        f"{copy_dir}/reports/acceptance/batch=*/verdict"
    ).count() == 2 * len(results)


def test_rebuilt_warehouse_dimensions_can_be_audited(spark, data, damaged):
    copy_dir = damaged(
        "core/dim_bank", lambda df: df.union(df.filter(F.col("bank_code") == "A"))
    )
    audit_df = bank_audits.bank_dimension_audit(spark, data, copy_dir)
    assert sorted(audit_df.select("bank_code", "mapping_rows", "status").collect()) == [
        ("A", 2, "FAIL"),
        ("B", 1, "PASS"),
    ]
    assert facts.dim_date(spark, data, copy_dir, RELEASE).count() == 90


def test_corrupted_quarterly_fact_fails_expected_checks(spark, data, damaged):
    invalid_values = {
        "bank_code": "UNKNOWN",
        "report_date": date(2022, 5, 5),
        "rwa_million": None,
        "tier1_ratio": 0,
        "lcr_ratio": None,
        "mlh_ratio": -1,
    }

    def duplicate_one_bank_and_add_invalid_row(fact_df):
        df = fact_df.filter(F.col("bank_code") == "A")
        return df.union(df).union(
            df.withColumns(
                {name: F.lit(value) for name, value in invalid_values.items()}
            )
        )

    copy_dir = damaged(
        "mart/fact_bank_quarterly", duplicate_one_bank_and_add_invalid_row
    )
    report_df = fact_checks.check_fact_bank_quarterly(spark, data, copy_dir, RELEASE)
    assert get_failed_checks(report_df) == {
        "row_count_difference": 1,
        "bank_count_difference": 1,
        "duplicate_keys": 1,
        "bank_calendar_mismatches": 1,
        "missing_required_values_rows": 1,
        "non_period_end_rows": 1,
        "unmatched_bank_rows": 1,
        "unmatched_date_rows": 1,
        "nonpositive_amount_rows": 1,
        "nonpositive_liquidity_rows": 1,
        "entity_date_mismatch_rows": 1,
        "capital_framework_mismatch_rows": 1,
        "lcr_missing_rows": 1,
        "mlh_missing_rows": 2,
        "unexpected_liquidity_pattern_rows": 1,
    }


def test_duplicate_dimension_row_causes_join_fan_out(spark, data, damaged):
    copy_dir = damaged(
        "core/dim_bank", lambda df: df.union(df.filter(F.col("bank_code") == "A"))
    )
    assert [
        row
        for row in fact_checks.relationship_audit(spark, data, copy_dir).collect()
        if row.status == "FAIL"
    ] == [
        ("dim_bank", "fact_bank_monthly", 6, 9, 0, 1, "FAIL"),
        ("dim_bank", "fact_bank_quarterly", 2, 3, 0, 1, "FAIL"),
    ]
    assert sorted(fact_checks.star_join_audit(spark, data, copy_dir).collect()) == [
        ("monthly", 6, 9, 0, 3, "FAIL"),
        ("quarterly", 2, 3, 0, 1, "FAIL"),
    ]


def test_missing_calendar_date_orphans_rows_in_all_four_facts(spark, data, damaged):
    copy_dir = damaged("core/dim_date", lambda df: df.filter(~F.col("is_quarter_end")))
    failures_df = fact_checks.relationship_audit(spark, data, copy_dir).filter(
        F.col("status") == "FAIL"
    )
    assert sorted(row.unmatched_rows for row in failures_df.collect()) == [1, 1, 2, 2]


def test_missing_macro_month_is_reported_without_dropping_bank_rows(
    spark, data, damaged
):
    copy_dir = damaged(
        "mart/fact_macro_monthly", lambda df: df.filter(F.month("report_date") != 2)
    )
    assert ("monthly", 6, 6, 2, 0, "FAIL") in fact_checks.star_join_audit(
        spark, data, copy_dir
    ).collect()
    assert get_failed_checks(
        fact_checks.check_macro_facts(spark, data, copy_dir, RELEASE)
    ) == {
        "row_count_difference": 1,
        "missing_periods_in_span": 1,
        "missing_bank_periods": 1,
    }


def test_only_reconciliation_detects_smallest_change_to_stored_amount(
    spark, data, damaged
):
    delta = F.when(
        (F.col("bank_code") == "A") & (F.month("report_date") == 1), Decimal("0.0001")
    ).otherwise(0)
    copy_dir = damaged(
        "mart/fact_bank_monthly",
        lambda df: df.withColumn("loans_million", df.loans_million + delta),
    )
    assert not get_failed_checks(
        fact_checks.check_fact_bank_monthly(spark, data, copy_dir, RELEASE)
    )
    failures_df = fact_checks.reconcile_stage_to_fact(spark, data, copy_dir).filter(
        F.col("status") == "FAIL"
    )
    assert failures_df.collect() == [("fact_bank_monthly", 6, 6, 1, 1, "FAIL")]


def test_staging_reconciliation_detects_missing_metadata(spark, data, built, damaged):
    assert fact_checks.reconcile_detail_staging(spark, data, str(built)).collect() == [
        ("national", 2, 2, 0, 0, "PASS")
    ]
    unit = F.when(F.col("metric_value") == 100, F.col("unit"))
    copy_dir = damaged(
        "staging/stage_cpi_detail", lambda df: df.withColumn("unit", unit)
    )
    assert fact_checks.reconcile_detail_staging(spark, data, copy_dir).collect() == [
        ("national", 2, 2, 1, 1, "FAIL")
    ]


@pytest.mark.parametrize(
    ("fault", "expected"),
    [
        (lambda df: df.filter(df.metric_value != 99), (2, 1, 1, 0)),
        (
            lambda df: df.withColumn(
                "metric_value", df.metric_value + Decimal("0.0001")
            ),
            (2, 2, 2, 2),
        ),
    ],
)
def test_reconciliation_without_warehouse_reads_back_staging_output(
    spark, data, monkeypatch, fault, expected
):
    publish = staging.publish_table
    monkeypatch.setattr(
        staging,
        "publish_table",
        lambda df, path, **options: publish(fault(df), path, **options),
    )
    assert fact_checks.reconcile_detail_staging(spark, data).collect() == [
        ("national", *expected, "FAIL")
    ]


def test_resumed_rebuild_keeps_completed_tables_and_matches_clean_run(
    spark, data, built, tmp_path, monkeypatch
):
    def raise_connection_error(*_, **__):
        raise ConnectionError("stopped for the test")

    with monkeypatch.context() as patcher, pytest.raises(ConnectionError):
        patcher.setattr(facts, "load_bank_fact", raise_connection_error)
        warehouse.rebuild_analysis_model(spark, data, str(tmp_path), RELEASE)
    assert (tmp_path / "reports/grain_audit").exists() and not (
        tmp_path / "mart"
    ).exists()
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")
    }

    warehouse.rebuild_analysis_model(spark, data, str(tmp_path), RELEASE)
    assert original_mtimes == {
        file: file.stat().st_mtime_ns for file in original_mtimes
    }

    def read_all_tables(root):
        table_dirs = {file.parent for file in root.rglob("*.parquet")}
        return {
            path.relative_to(root): sorted(map(str, pq.read_table(path).to_pylist()))
            for path in table_dirs
        }

    assert read_all_tables(tmp_path) == read_all_tables(built)


def test_export_reads_stored_model_and_casts_only_ratios(spark, data, damaged):
    copy_dir = damaged(
        "mart/fact_bank_quarterly", lambda df: df.filter(F.col("bank_code") == "A")
    )
    warehouse.serving_export(spark, data, copy_dir, RELEASE)
    (exported,) = spark.read.parquet(
        f"{copy_dir}/serving/fact_bank_quarterly"
    ).collect()
    assert (exported.rwa_million, exported.cet1_ratio, exported.mlh_ratio) == (
        Decimal(100),
        0.1,
        None,
    )
