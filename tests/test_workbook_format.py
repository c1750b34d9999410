"""Tests for the workbook data source and the audit of rows beyond a pinned range. Generated workbooks are synthetic."""

import os
import subprocess
import sys
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from ledgerstar.layout import MONTHLY_HEADERS, SOURCE_MANIFEST
from ledgerstar.sources import workbooks
from ledgerstar.sources.workbook_format import (
    WorkbookSource,
    plan_partitions,
    read_workbooks,
)
from tests.comparison import assert_same_rows
from tests.tables import workbook, write_tables
from tests.test_downloads import entry, rewrite_workbook

LARGE_SHEET_ROWS = [
    ["Id", "Name"],
    *([str(n), f"name {n % 7}"] if n % 50 else [] for n in range(1, 6000)),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    files = {
        "a.xlsx": workbook(
            {
                "Data": [
                    ["title"],
                    ["Id", "Name", None, "NAME", "_row_no"],
                    ["1", "x", "?", "y", "z"],
                ]
            }
        ),
        "_2026/b %20.xlsx": workbook(
            {
                "Data": [
                    [],
                    ["Name", "Extra", "Id", "Id"],
                    [],
                    ["w", "e", "2", "9"],
                    ["v"],
                ]
            }
        ),
        "c.xlsx": workbook({"Data": [[], ["Id"]]}),
        "0 empty.bin": b"",
        "other.bin": workbook({"Data ": [["Id"], ["3"]]}),
    }
    root = tmp_path_factory.mktemp("downloads")
    for name, content in files.items():
        (root / name).parent.mkdir(exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def test_recursive_read_resolves_columns_by_header_and_reports_unreadable_files(
    spark, folder
):
    df = read_workbooks(spark, folder, "Data", "A2:F", mode="permissive")
    assert df.columns == ["_file_name", "_row_no", "_problem", "Name", "Extra", "Id"]
    assert Counter(map(tuple, df.collect())) == Counter(
        [
            ("a.xlsx", 3, None, "x", None, "1"),
            ("_2026/b %20.xlsx", 4, None, "w", "e", "2"),
            ("_2026/b %20.xlsx", 5, None, "v", None, None),
            ("0 empty.bin", None, "NOT_WORKBOOK", None, None, None),
            ("other.bin", None, "NO_SHEET", None, None, None),
        ]
    )
    with pytest.raises(Exception, match="NOT_WORKBOOK|NO_SHEET"):
        read_workbooks(spark, folder, "Data", "A2:F").collect()


def test_single_file_keeps_empty_rows_in_bounded_range_and_sql_reads_directory(
    spark, folder
):
    df = read_workbooks(spark, f"{folder}/a.xlsx", "Data", "A2:E4")
    assert df.columns[3:] == ["Id", "Name"]
    assert sorted(df.collect()) == [
        ("a.xlsx", 3, None, "1", "x"),
        ("a.xlsx", 4, None, None, None),
    ]

    options = f"path '{folder}', sheet 'Data', range 'A2:F', pathGlobFilter '*.xlsx'"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW sheets (Id string, Absent string) USING workbook OPTIONS ({options})"
    )
    assert spark.sql(
        "SELECT count(*), sum(CAST(Id AS int)), count(Absent) FROM sheets"
    ).collect() == [(3, 3, 0)]
    assert (
        read_workbooks(
            spark, folder, "Data", "A2:F", ["Id"], pathGlobFilter="*.none"
        ).collect()
        == []
    )


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        ({"range": "B2:A3"}, "no range"),
        ({"range": "a1:b2"}, "no range"),
        ({"mode": "lenient"}, "FAILFAST or PERMISSIVE"),
        ({"sheet": "Absent"}, "give a schema"),
    ],
)
def test_invalid_options_are_rejected(folder, options, complaint):
    with pytest.raises(Exception, match=complaint):
        WorkbookSource(
            {"path": folder, "sheet": "Data", "range": "A2:F", **options}
        ).schema()


def test_schema_requires_string_types_and_problem_column_in_permissive_mode(
    spark, folder
):
    source = WorkbookSource(
        {"path": folder, "sheet": "Data", "range": "A2:F", "mode": "PERMISSIVE"}
    )
    with pytest.raises(TypeError, match="must be a string"):
        source.reader(spark.createDataFrame([], "Id int").schema)
    with pytest.raises(ValueError, match="unnoticed"):
        source.reader(spark.createDataFrame([], "Id string").schema)


def test_large_workbook_is_split_across_partitions_with_no_partial_read_if_corrupt(
    spark, tmp_path
):
    content = workbook({"Data": LARGE_SHEET_ROWS})
    (tmp_path / "sound").write_bytes(content)
    # Simulate corruption: one cell refers to a shared string that does not exist.
    corrupted_content = rewrite_workbook(
        content, lambda xml: xml.replace(b'<c r="A5900">', b'<c r="A5900" t="s">')
    )
    (tmp_path / "damaged").write_bytes(corrupted_content)

    def read_file(name, **options):
        return read_workbooks(
            spark,
            str(tmp_path / name),
            "Data",
            "A1:B",
            partBytes=len(content) // 3 + 1,
            **options,
        )

    rows = (
        read_file("sound")
        .select("_row_no", "Id", "Name", F.spark_partition_id())
        .collect()
    )
    assert sorted(row[:3] for row in rows) == [
        (n, *cells) for n, cells in enumerate(LARGE_SHEET_ROWS[1:], start=2) if cells
    ]
    partition_sizes = Counter(row[3] for row in rows).values()
    assert len(partition_sizes) == 3 and max(partition_sizes) < 1.1 * min(
        partition_sizes
    )
    assert read_file("damaged", headers=["Id"], mode="PERMISSIVE").collect() == [
        ("damaged", None, "NOT_WORKBOOK", None)
    ]
    with pytest.raises(Exception, match="NOT_WORKBOOK"):
        read_file("damaged", headers=["Id"]).collect()


def test_partitions_are_balanced_by_size_and_include_each_split_once():
    files = [
        ("large", "large", 60 << 20),
        *((str(n), str(n), n * 100) for n in range(3000)),
    ]
    partitions = plan_partitions(files, 2 << 20, 8, split=True)
    partition_costs = [
        sum(split.cost for split in partition.pieces) for partition in partitions
    ]
    assert len(partitions) == 32 and max(partition_costs) < 1.01 * min(partition_costs)
    planned_splits = sorted(
        (split.file_name, split.part)
        for partition in partitions
        for split in partition.pieces
    )
    assert planned_splits == sorted(
        [*(("large", part) for part in range(30)), *((str(n), 0) for n in range(3000))]
    )


def test_pickled_source_works_without_package_installed(folder, tmp_path):
    script = "import pickle, sys; sys.modules['ledgerstar'] = None; source = pickle.load(sys.stdin.buffer)\n"
    script += "reader = source.reader(source.schema())\n"
    script += "print(sum(len(batch) for task in reader.partitions() for batch in reader.read(task)))"
    source = WorkbookSource(
        {"path": folder, "sheet": "Data", "range": "A2:F", "mode": "PERMISSIVE"}
    )
    stdout = subprocess.check_output(
        [sys.executable, "-c", script], input=cloudpickle.dumps(source), cwd=tmp_path
    )
    assert int(stdout) == 5


def test_source_matches_monthly_loader_on_sample_archive(spark, sample_dir, tmp_path):
    manifest = pq.read_table(f"{sample_dir}/source_manifest.parquet").to_pylist()
    loaded_rows = workbooks.load_monthly_workbooks(spark, sample_dir).collect()
    loaded_sheets = {(row.file_name, row.sheet) for row in loaded_rows}
    entries_by_file = {
        row["file_name"]: row
        for row in manifest
        if (row["file_name"], row["sheet"]) in loaded_sheets
    }
    layouts = {
        name: (row["sheet"], row["cell_range"].rstrip("0123456789"))
        for name, row in entries_by_file.items()
    }
    [(layout, _)] = Counter(layouts.values()).most_common(1)
    for file in pq.read_table(f"{sample_dir}/workbook_files.parquet").to_pylist():
        if layouts.get(file["file_name"]) == layout:
            (tmp_path / file["file_name"]).write_bytes(file["content"])

    last_row_by_file = {
        name: int(entries_by_file[name]["cell_range"].removeprefix(layout[1]))
        for name in os.listdir(tmp_path)
    }
    rows = (
        read_workbooks(spark, str(tmp_path), *layout, list(MONTHLY_HEADERS.values()))
        .drop("_problem")
        .collect()
    )
    expected = [
        (row[0], *row[2:])
        for row in loaded_rows
        if row.file_name in last_row_by_file and any(row[3:])
    ]
    assert len(last_row_by_file) > 1
    assert_same_rows(
        [row for row in rows if row[1] <= last_row_by_file[row[0]] and any(row[2:])],
        expected,
    )


def test_range_audit_distinguishes_truncated_rows_from_footnotes(spark, tmp_path):
    rows = [
        ["Id", "Name"],
        ["1", "a"],
        [],
        ["3", "c"],
        [],
        ["a note"],
        [None, None, "beside", "the range"],
    ]
    ranges = {
        "fits": "A1:B4",
        "generous": "A1:B9",
        "stale": "A1:B2",
        "headers": "A1:B1",
        "reversed": "B4:A1",
    }
    files = [
        {"file_name": name, "content": workbook({"Data": rows})} for name in ranges
    ]
    manifest = [
        *map(entry, ranges, ranges.values()),
        entry("stale", "A1:B2"),
        entry("gone", "A1:B2"),
    ]
    data_dir = write_tables(tmp_path, workbook_files=files, source_manifest=manifest)
    assert {
        row.file_name: row[2:]
        for row in workbooks.pinned_range_audit(spark, data_dir).collect()
    } == {
        "fits": (4, 1, 0, 1, 4, "PASS"),
        "generous": (9, 5, 0, 0, 4, "PASS"),
        "stale": (2, 0, 1, 1, 4, "OUTGROWN"),
        "headers": (1, 0, 2, 1, 4, "OUTGROWN"),
        "reversed": (1, None, None, None, None, "BAD_RANGE"),
        "gone": (2, None, None, None, None, "NO_FILE"),
    }
    assert (
        workbooks.pinned_range_audit(spark, write_tables(tmp_path / "empty")).collect()
        == []
    )


def test_range_audit_of_sample_archive_matches_counts_from_extended_range(
    spark, sample_dir
):
    manifest_df = spark.read.schema(SOURCE_MANIFEST).parquet(
        f"{sample_dir}/source_manifest.parquet"
    )
    audit_rows = workbooks.pinned_range_audit(spark, sample_dir).collect()
    assert (
        len(audit_rows) == manifest_df.select("file_name", "sheet").distinct().count()
    )
    readable_sheets = {
        row[:2]: row for row in audit_rows if row.status in ("PASS", "OUTGROWN")
    }

    last_row = max(row.last_listed_row for row in readable_sheets.values()) + 100
    extended_manifest_df = manifest_df.withColumn(
        "cell_range", F.regexp_replace("cell_range", "[0-9]+$", str(last_row))
    )
    blocks_df = workbooks.read_ranges(
        workbooks.workbook_files(spark, sample_dir, None), extended_manifest_df
    )
    expected_counts = {key: [0, 0, 0] for key in readable_sheets}
    for block in (
        block for block in blocks_df.collect() if block[:2] in readable_sheets
    ):
        key = block.file_name, block.sheet
        for row_no, cells in enumerate(
            block.rows, block.header_row + block.rows_before + 1
        ):
            non_null_count = sum(cell is not None for cell in cells)
            if row_no <= readable_sheets[key].last_listed_row:
                expected_counts[key][0] += non_null_count == 0
            elif non_null_count:
                expected_counts[key][1 if non_null_count > 1 else 2] += 1
    assert (
        readable_sheets
        and {key: list(row[3:6]) for key, row in readable_sheets.items()}
        == expected_counts
    )
