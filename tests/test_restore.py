"""Tests for reading the model as of an earlier load (time travel) and rolling back a bad load."""

from datetime import UTC, date, datetime

import pytest

from ledgerstar.operators import history, mart
from ledgerstar.operators.mart import FIRST_BUILD, Mart
from ledgerstar.operators.publishing import LoadRefused
from ledgerstar.plans import loads, warehouse
from ledgerstar.plans.facts import MONTHLY_FACT
from ledgerstar.streaming import deliveries
from tests.tables import add_rows, mapping_rows, monthly_row, rate_row, write_tables

MONTHLY = MONTHLY_FACT.name
OCTOBER = date(2025, 10, 31)
NOVEMBER = date(2025, 11, 30)


def assets(df):
    return {
        (row.bank_code, row.report_date.month): row.assets_million
        for row in df.collect()
    }


def test_restore_rolls_back_bad_load_atomically_and_later_loads_use_restored_state(
    spark, tmp_path, stop_once
):
    good_rows = [monthly_row(code, OCTOBER) for code in "AB"]
    bad_rows = [
        monthly_row("A", OCTOBER, "2026-02-01", assets="100000"),
        monthly_row("A", NOVEMBER, "2026-02-01"),
    ]
    rates = [rate_row(str(OCTOBER)), rate_row(str(NOVEMBER))]
    warehouse_dir = str(tmp_path)
    data_dir = write_tables(
        tmp_path,
        bank_mapping=mapping_rows("A", "B"),
        raw_bank_monthly=good_rows + bad_rows,
        raw_rates=rates,
    )
    warehouse.refresh_analysis_model(spark, data_dir, warehouse_dir)
    Mart(spark, warehouse_dir).store_by_bank(MONTHLY, 2)
    good_assets = {("A", 10): 100, ("B", 10): 100}
    bad_assets = {("A", 10): 100_000, ("B", 10): 100, ("A", 11): 100}

    def restore(load_id):
        return {
            row[:2]: row[2:]
            for row in loads.restore_model(
                spark, "no such folder", warehouse_dir, load_id
            ).collect()
        }

    stop_once(mart, "adopted/batch=1")
    with pytest.raises(ConnectionError):
        restore(FIRST_BUILD)
    assert assets(Mart(spark, warehouse_dir).fact(MONTHLY)) == bad_assets
    assert restore(FIRST_BUILD) == {
        (MONTHLY, OCTOBER): (2, 2, 0, 0, 1),
        (MONTHLY, NOVEMBER): (1, 0, 1, 0, 0),
        ("fact_macro_monthly", NOVEMBER): (1, 0, 1, 0, 0),
    }
    snapshot = Mart(spark, warehouse_dir)
    assert (
        assets(snapshot.fact(MONTHLY))
        == assets(snapshot.fact_by_bank(MONTHLY))
        == good_assets
    )
    assert (
        snapshot.staged(MONTHLY_FACT.staging).count()
        == history.read_versions(snapshot, MONTHLY).count()
        == 2
    )
    assert assets(Mart(spark, warehouse_dir, load=0).fact(MONTHLY)) == bad_assets
    assert restore(FIRST_BUILD) == {} and Mart(spark, warehouse_dir).load == 1

    # The bucketed copy still contains the bad October data, which this load does not update.
    add_rows(
        data_dir,
        "raw_bank_monthly",
        [monthly_row("B", NOVEMBER, "2026-03-01", assets="7")],
    )
    warehouse.refresh_analysis_model(
        spark, data_dir, warehouse_dir, cutoff=datetime(2026, 3, 1, tzinfo=UTC)
    )
    snapshot = Mart(spark, warehouse_dir)
    assert (
        assets(snapshot.fact(MONTHLY))
        == assets(snapshot.fact_by_bank(MONTHLY))
        == good_assets | {("B", 11): 7}
    )
    assert {row.status for row in loads.reconcile_staged_rows(snapshot).collect()} == {
        "PASS"
    }

    assert restore(0) == {
        (MONTHLY, OCTOBER): (2, 2, 0, 0, 1),
        (MONTHLY, NOVEMBER): (1, 1, 1, 1, 0),
    }
    assert assets(Mart(spark, warehouse_dir).fact_by_bank(MONTHLY)) == bad_assets
    for load_id, expected_error in [(None, "the latest is 3"), (9, "no load 9")]:
        with pytest.raises(ValueError, match=expected_error):
            restore(load_id)


def test_streaming_totals_reflect_restore(spark, tmp_path):
    data_dir = write_tables(tmp_path, bank_mapping=mapping_rows("A"))
    warehouse_dir = str(tmp_path)

    def run_stream(*rows):
        add_rows(data_dir, "raw_bank_monthly", rows)
        totals = deliveries.stream_monthly_totals(
            spark, data_dir, warehouse_dir
        ).collect()
        return {row.report_date.month: row.assets_million for row in totals}

    assert run_stream(monthly_row("A", OCTOBER)) == {10: 100}
    good_load_id = Mart(spark, warehouse_dir).load
    assert run_stream(
        monthly_row("A", OCTOBER, "2026-02-01", assets="9"), monthly_row("A", NOVEMBER)
    ) == {10: 9, 11: 100}
    loads.restore_model(spark, data_dir, warehouse_dir, good_load_id)
    assert run_stream(monthly_row("A", "2025-12-31", assets="5")) == {10: 100, 12: 5}


def test_commit_from_stale_snapshot_is_rejected(spark, tmp_path):
    df = spark.createDataFrame([(OCTOBER,)], "report_date date")
    warehouse_dir = str(tmp_path)
    first_writer = Mart(spark, warehouse_dir)
    first_writer.stage("stage_rates", df)
    second_writer = Mart(spark, warehouse_dir)
    second_writer.stage("stage_cpi_monthly", df)
    first_writer.adopt()
    with pytest.raises(LoadRefused, match="load 0 has been adopted since"):
        second_writer.adopt()
    assert list(Mart(spark, warehouse_dir).staged_batches) == ["stage_rates"]
