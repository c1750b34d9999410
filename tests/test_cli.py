from datetime import UTC, datetime

from ledgerstar.cli import build_parser, main


def test_cli_options_are_derived_from_job_parameters():
    parser = build_parser()
    assert "overview_report" in parser.format_help()
    args = parser.parse_args(
        ["overview_report", "data", "--month", "2026-06", "--banks", "A", "B"]
    )
    assert (args.month, args.banks) == ("2026-06", ["A", "B"])
    args = parser.parse_args(["snapshot_revisions", "data", "--cutoff", "2025-07-01"])
    assert args.cutoff == datetime(2025, 7, 1, tzinfo=UTC)


def test_release_file_overrides_only_specified_keys(tmp_path):
    (tmp_path / "next.toml").write_text(
        "calendar_end = 2027-12-31\nbank_quarters = [2013-03-31, 2026-06-30]\n"
    )
    release = (
        build_parser()
        .parse_args(["grain_audit", "data", "--release", f"{tmp_path}/next.toml"])
        .release
    )
    assert (
        release.calendar_end.year,
        release.bank_quarters.periods,
        release.bank_months.periods,
    ) == (2027, 54, 89)


def test_result_is_written_and_printed(spark, messy_dir, tmp_path, capsys):
    assert (
        main(
            [
                "raw_preview",
                messy_dir,
                "--count",
                "3",
                "--output",
                f"{tmp_path}/preview",
            ]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/preview").count() == 3
    assert "institution_name" in capsys.readouterr().out


def test_rejected_load_and_failed_validation_exit_with_code_one(
    spark, messy_dir, capsys
):
    assert main(["stage_rates", messy_dir, "--strict"]) == 1
    assert "BAD_NUMBER" in capsys.readouterr().err
    assert main(["audit_quarterly_dates", messy_dir, "--require-pass"]) == 1
    assert "invalid_period_dates" in capsys.readouterr().err
    assert main(["workbook_schema_gate", messy_dir, "--require-pass"]) == 1
    assert "NOT_WORKBOOK" in capsys.readouterr().err
