"""Scalability and data skew tests that inspect Spark's executed physical plans."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from ledgerstar.operators.mart import Mart
from ledgerstar.operators.publishing import QUARANTINE_PATH
from ledgerstar.plans import (
    analysis,
    bank_audits,
    fact_checks,
    facts,
    measures,
    reports,
    series_audits,
    staging,
    staging_checks,
    warehouse,
)
from ledgerstar.sources import workbooks
from tests.comparison import assert_matches_sql_definition
from tests.tables import add_rows, mapping_rows, monthly_row, serial, write_tables

RAW_PANEL_SCAN = r"FileScan parquet \[row_id#\w+,source_file#\w+,loaded_at#\w+,period#"
RAW_PERIOD_SCAN = r"FileScan parquet \[[^\]]*\bperiod#"


def executed_plan(df, capsys):
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.fixture
def cluster(spark):
    """Return a session that simulates large data by disabling auto-broadcast and lowering the skew threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return session


@pytest.fixture(scope="module")
def skewed_dir(tmp_path_factory):
    """Write a skewed dataset: most rows belong to one bank and month, and most selections include that bank."""
    bank_codes = [f"B{i}" for i in range(20)]
    data_dir = write_tables(
        tmp_path_factory.mktemp("skewed"),
        bank_mapping=mapping_rows(*bank_codes),
        raw_bank_monthly=[
            monthly_row(code, day)
            for code in bank_codes
            for day in ["2025-07-31", "2026-07-31"]
        ],
    )
    for batch in range(4):
        ids = range(batch * 2000, (batch + 1) * 2000)
        add_rows(
            data_dir,
            "raw_bank_monthly",
            [monthly_row("B0", "2026-07-31", assets=str(i)) for i in ids],
        )
        add_rows(
            data_dir,
            "report_selections",
            [{"selection_id": i, "bank_codes": ["B0"]} for i in ids],
        )
    return data_dir


def test_many_to_many_join_rows_are_counted_without_being_materialized(spark, tmp_path):
    rows = [monthly_row("A", "2026-07-31") for _ in range(20_000)]
    data_dir = write_tables(
        tmp_path, bank_mapping=mapping_rows("A") * 200_000, raw_bank_monthly=rows
    )
    join_count = 20_000 * 200_000
    assert (
        "bank_rows_after",
        join_count,
        join_count,
        "PASS",
    ) in staging_checks.trial_join_monthly(spark, data_dir).collect()
    assert [
        row.surplus
        for row in fact_checks.unloaded_monthly_rows(spark, data_dir).collect()
    ] == [join_count - 1]
    assert [
        row.repeated_key_rows
        for row in warehouse.checked_fact_append(spark, data_dir).collect()
    ] == [join_count - 1]
    assert facts.fact_bank_monthly(spark, data_dir, str(tmp_path)).count() == 1
    quarantine_df = spark.read.parquet(
        f"{tmp_path}/mart/fact_bank_monthly/{QUARANTINE_PATH}"
    )
    assert quarantine_df.groupBy("reason").sum("copies").collect() == [
        ("SUPERSEDED", join_count - 1)
    ]


def test_multi_block_sheet_has_no_missing_or_duplicate_cells(cluster, tmp_path):
    rows = {10: ["Series ID", "S1", "S2"]} | {
        row_no: [serial("2026-03-01"), str(row_no)] for row_no in range(11, 4500)
    }
    detail_rows = [
        {"workbook": "long", "sheet": "Data1", "row_no": row_no, "cells": cells}
        for row_no, cells in rows.items()
    ]
    data_dir = write_tables(tmp_path, raw_cpi_detail=detail_rows)
    assert_matches_sql_definition(
        staging.stage_cpi_detail(cluster, data_dir), "stage_cpi_detail", data_dir
    )


@pytest.mark.parametrize(
    "job",
    [
        analysis.peer_share,
        analysis.component_mix,
        analysis.period_change,
        analysis.point_change,
        measures.closing_balances,
        measures.selection_peer_share,
        reports.closing_balance_matrix,
        staging_checks.trial_join_monthly,
        bank_audits.audit_bank_values,
    ],
)
def test_panel_is_scanned_once_without_python_udfs_or_cross_joins(
    spark, messy_dir, capsys, job
):
    plan = executed_plan(job(spark, messy_dir), capsys)
    scan_counts = Counter(
        re.findall(r"(\w+)#", " ".join(re.findall(r"FileScan parquet \[(.*?)\]", plan)))
    )
    assert (scan_counts["assets"], scan_counts["footnote"]) == (1, 0)
    assert not re.search("Cartesian|NestedLoop|Python|Arrow", plan)


def test_top_banks_limit_is_applied_before_shuffle(spark, messy_dir, capsys):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        executed_plan(analysis.top_two_share(spark, messy_dir), capsys),
    )


@pytest.fixture
def written_plans(monkeypatch, capsys):
    """Record the output path and physical plan of every Parquet write during the test."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, path, **options):
        capsys.readouterr()
        writer._df.explain()
        plans.append((path, capsys.readouterr().out))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return plans


@pytest.mark.parametrize(
    ("job", "step"),
    [
        (staging.stage_bank_monthly, RAW_PANEL_SCAN),
        (staging.stage_bank_quarterly, RAW_PANEL_SCAN),
        (facts.fact_bank_monthly, RAW_PANEL_SCAN),
        (facts.fact_bank_quarterly, RAW_PANEL_SCAN),
        (fact_checks.check_fact_bank_monthly, RAW_PERIOD_SCAN),
        (fact_checks.check_fact_bank_quarterly, RAW_PERIOD_SCAN),
        (fact_checks.unloaded_monthly_rows, RAW_PERIOD_SCAN),
        (fact_checks.reconcile_stage_to_fact, r"FileScan parquet \[[^\]]*\bassets#"),
        (fact_checks.reconcile_stage_to_fact, r"FileScan parquet \[[^\]]*\brwa#"),
        (reports.overview_report, RAW_PERIOD_SCAN),
        (reports.lending_report, RAW_PERIOD_SCAN),
        (reports.capital_report, RAW_PERIOD_SCAN),
        (reports.measure_table, r"FileScan parquet \[[^\]]*\bassets#"),
        (staging.stage_cpi_detail, r"Generate inline\(sheet_columns"),
        (series_audits.detail_register_audit, r"Generate posexplode\(ids"),
    ],
)
def test_raw_rows_are_parsed_in_one_pass_and_never_cached(
    spark, messy_dir, written_plans, capsys, job, step
):
    final_plan = executed_plan(job(spark, messy_dir), capsys)
    plans = "".join(plan for _, plan in written_plans) + final_plan
    assert len(re.findall(step, plans)) == 1 and "InMemoryRelation" not in plans


@pytest.mark.parametrize("most_keys", [0, 10])
def test_single_month_merge_and_ranking_prune_other_partitions(
    cluster, tmp_path, monkeypatch, most_keys
):
    rows = [
        monthly_row(code, day)
        for code in "AB"
        for day in ["2026-01-31", "2026-02-28", "2026-07-31"]
    ]
    data_dir = write_tables(
        tmp_path, bank_mapping=mapping_rows("A", "B"), raw_bank_monthly=rows
    )
    facts.fact_bank_monthly(cluster, data_dir, str(tmp_path))
    # Deliberately corrupt an unrelated partition so that any job that reads it fails.
    for file in (tmp_path / "mart/fact_bank_monthly/report_date=2026-02-28").glob(
        "*.parquet"
    ):
        file.write_bytes(b"corrupt")

    monkeypatch.setattr(warehouse, "MOST_BROADCAST_KEYS", most_keys)
    updates_dir = write_tables(
        tmp_path / "later",
        raw_bank_monthly=[monthly_row("B", "2026-07-31", "2026-08-01", assets="900")],
    )
    raw_df = cluster.read.parquet(f"{updates_dir}/raw_bank_monthly.parquet")
    mapping_df = cluster.read.parquet(f"{data_dir}/bank_mapping.parquet")
    mart = Mart(cluster, str(tmp_path))
    warehouse.merge_bank_rows(mart, facts.MONTHLY_FACT, raw_df, mapping_df)
    mart.adopt()
    ranking_df = analysis.asset_league_table(cluster, data_dir, str(tmp_path))
    assert sorted(
        ranking_df.select("position", "bank_code", "peer_share").collect()
    ) == [(1, "B", 0.9), (2, "A", 0.1)]


def test_workbook_bytes_are_shuffled_only_if_manifest_exceeds_broadcast_limit(
    cluster, sample_dir, capsys, monkeypatch
):
    files_df = cluster.read.parquet(f"{sample_dir}/workbook_files.parquet")
    manifest_df = cluster.read.parquet(f"{sample_dir}/source_manifest.parquet").filter(
        F.col("kind") == "bank_monthly"
    )

    def read_and_detect_shuffle():
        blocks_df = workbooks.read_ranges(files_df, manifest_df, headers_only=True)
        capsys.readouterr()
        blocks_df.explain("formatted")
        exchange_inputs = re.findall(
            r"Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
        )
        return any("content#" in columns for columns in exchange_inputs), sorted(
            blocks_df.collect()
        )

    is_shuffled, blocks = read_and_detect_shuffle()
    assert blocks and not is_shuffled and not any(block.rows for block in blocks)
    monkeypatch.setattr(workbooks, "MOST_BROADCAST_BYTES", 0)
    assert read_and_detect_shuffle() == (True, blocks)


def test_opens_only_downloads_in_manifest_once_each(
    spark, sample_dir, tmp_path, capsys, monkeypatch
):
    manifest_df = spark.read.parquet(f"{sample_dir}/source_manifest.parquet").filter(
        F.col("kind") == "cpi_detail"
    )
    archive = dict(spark.read.parquet(f"{sample_dir}/workbook_files.parquet").collect())
    for name, content in archive.items():
        (tmp_path / name).write_bytes(content)
    open_count = spark.sparkContext.accumulator(0)
    original_open = workbooks.open_download
    monkeypatch.setattr(
        workbooks,
        "open_download",
        lambda path: open_count.add(1) or original_open(path),
    )

    plan = executed_plan(
        workbooks.read_ranges(
            workbooks.list_downloads(spark, str(tmp_path)), manifest_df
        ),
        capsys,
    )
    entries = {
        (row.file_name, row.sheet)
        for row in manifest_df.collect()
        if row.file_name in archive
    }
    assert open_count.value == len({name for name, _ in entries}) < len(entries)
    assert not re.search("LocalTableScan|ExistingRDD", plan)


def test_selection_trends_shuffles_between_join_and_partial_aggregation(
    cluster, skewed_dir, capsys
):
    plan = executed_plan(measures.selection_trends(cluster, skewed_dir), capsys)
    child_plan = re.split(
        r"Aggregate\(keys?=\[list_id#\w+, report_date#\w+\], functions=\[partial_.*",
        plan,
    )[1]
    assert re.search("Exchange|Join", child_plan).group() == "Exchange"
