from collections import Counter
from decimal import Decimal
from types import SimpleNamespace

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from ledgerstar.operators.checks import (
    ChecksFailed,
    build_check_report,
    compare_by_digest,
    compare_rows,
    require_pass,
)
from ledgerstar.operators.publishing import (
    PUBLISH_MODE_KEY,
    QUARANTINE_PATH,
    LoadRefused,
    is_published,
    next_batch_id,
    publish_table,
    list_published_batches,
    read_quarantine,
    read_table,
    create_scratch_folder,
)

BAGS = st.lists(
    st.tuples(st.sampled_from([None, "", "a"]), st.sampled_from([None, 0, 1])),
    max_size=30,
)


@settings(max_examples=5, deadline=None, database=None)
@given(BAGS, BAGS)
def test_compare_rows_returns_multiset_difference_in_both_directions(
    spark, source, target
):
    diff = compare_rows(
        *(
            spark.createDataFrame(rows, "text string, n int")
            for rows in (source, target)
        )
    ).collect()
    assert +Counter({row[:2]: row.only_in_source for row in diff}) == Counter(
        source
    ) - Counter(target)
    assert +Counter({row[:2]: row.only_in_target for row in diff}) == Counter(
        target
    ) - Counter(source)


@settings(max_examples=5, deadline=None, database=None)
@given(BAGS, BAGS, BAGS)
def test_compare_by_digest_matches_multiset_difference(spark, shared, source, target):
    source, target = shared + source[:2], shared[::-1] + target[:1]
    dfs = (
        spark.createDataFrame(rows, "text string, n int") for rows in (source, target)
    )
    diff = compare_by_digest(*dfs, ["text"]).collect()
    assert +Counter({row[:2]: row.only_in_source for row in diff}) == Counter(
        source
    ) - Counter(target)
    assert +Counter({row[:2]: row.only_in_target for row in diff}) == Counter(
        target
    ) - Counter(source)
    assert [
        sum(row[side] for row in diff) for side in ("source_rows", "target_rows")
    ] == [len(source), len(target)]


def test_compare_by_digest_short_circuits_equal_groups_and_detects_small_changes_and_swapped_nulls(
    spark, capsys
):
    df = spark.range(1000).selectExpr(
        "id % 10 day", "id", "if(id = 3, null, 1.0000) a", "if(id = 3, 1.0000, null) b"
    )
    matched_df = compare_by_digest(
        df.withColumn("copies", F.lit(2)), df.union(df), ["day"], F.col("copies")
    )
    assert sorted(
        matched_df.select("day", "source_rows", "only_in_source").collect()
    ) == [(day, 200, 0) for day in range(10)]
    matched_df.explain()
    assert "Range" not in capsys.readouterr().out

    modified_a = F.when(F.col("id") == 7, F.col("a") + Decimal("0.0001")).otherwise(1)
    diff = compare_by_digest(
        df, df.withColumns({"a": modified_a, "b": F.lit(None)}), ["day"]
    ).collect()
    assert sorted(row.id for row in diff if row.only_in_target) == [3, 7]
    assert {row.day for row in diff if row.id is not None} == {3, 7}


def test_not_null_and_check_constraints_are_evaluated_on_write_without_rereading(
    spark, tmp_path, monkeypatch
):
    df = spark.range(9).withColumn("amount", F.col("id") - 2)
    rules = {"checks": {"positive": F.col("amount") > 0}}
    monkeypatch.setattr(DataFrameReader, "parquet", None)
    with pytest.raises(LoadRefused, match="'not_positive': 3"):
        publish_table(df, f"{tmp_path}/t", required=["amount"], **rules)


def test_marker_mode_publishes_without_rename_and_hides_uncommitted_writes(
    spark, tmp_path
):
    session = spark.newSession()
    path = f"{tmp_path}/t/batch=0"
    session.conf.set(PUBLISH_MODE_KEY, "marker")
    # Simulate a writer that was killed before it could write its commit marker or clean up.
    session.range(7).write.parquet(f"{path}/_drafts/killed/refused=false")
    with pytest.raises(LoadRefused):
        publish_table(session.range(2).union(session.range(2)), path, key=["id"])
    assert not is_published(session, path) and not list(
        list_published_batches(session, f"{tmp_path}/t")
    )
    with pytest.raises(FileNotFoundError):
        read_table(session, path)

    published_df = publish_table(
        session.range(2),
        path,
        rejected=session.range(5).withColumn("reason", F.lit("ODD")),
    )
    assert all("/batch=0/_drafts/" in file for file in published_df.inputFiles())
    assert (read_table(spark, path).count(), read_quarantine(spark, path).count()) == (
        2,
        5,
    )
    assert (
        list(list_published_batches(spark, f"{tmp_path}/t")) == [0]
        and (tmp_path / "t/batch=0/_drafts/killed").exists()
    )
    with pytest.raises(FileExistsError):
        publish_table(spark.range(9), path)


def test_check_report_compares_counts_with_expected_values(spark):
    schema = "size int, clean int, dirty int, full int, unknown int, note int"
    counts_df = spark.createDataFrame([(3, 0, 2, 3, None, 9)], schema)
    report_df = build_check_report(
        counts_df,
        keep=["size"],
        expected={"full": F.col("size")},
        informational=["note"],
    )
    statuses = {row.check_name: row.status for row in report_df.collect()}
    assert statuses == {
        "clean": "PASS",
        "dirty": "FAIL",
        "full": "PASS",
        "unknown": "FAIL",
        "note": "INFO",
    }
    require_pass(report_df.filter(F.col("check_name").isin("clean", "note")))
    with pytest.raises(ChecksFailed, match="dirty"):
        require_pass(report_df)


@pytest.mark.parametrize(
    ("rows", "broken"),
    [
        ([(1, "a", 1), (1, "b", 1)], "duplicate_keys"),
        ([(None, "a", 1)], "null_rows"),
        ([(1, None, 1)], "null_rows"),
        ([(1, "a", -1)], "not_positive"),
    ],
)
def test_constraint_violation_rejects_load_and_leaves_no_files(
    spark, tmp_path, rows, broken
):
    rows = spark.createDataFrame(rows, "id int, name string, amount int")
    with pytest.raises(LoadRefused, match=broken):
        publish_table(
            rows,
            f"{tmp_path}/t",
            key=["id"],
            required=["name"],
            checks={"positive": F.col("amount") > 0},
        )
    assert not list(tmp_path.iterdir())


def test_check_constraint_passes_when_it_evaluates_to_null(spark, tmp_path):
    df = spark.range(1).withColumn("amount", F.lit(None).cast("int"))
    assert (
        publish_table(
            df, f"{tmp_path}/t", checks={"positive": F.col("amount") > 0}
        ).count()
        == 1
    )


def test_published_table_excludes_quarantined_rows_and_cannot_be_overwritten(
    spark, tmp_path
):
    path = f"{tmp_path}/with space/t"
    publish_table(
        spark.range(2), path, rejected=spark.range(5).withColumn("reason", F.lit("ODD"))
    )
    with pytest.raises(FileExistsError):
        publish_table(spark.range(9), path)
    assert spark.read.parquet(path).count() == 2
    assert spark.read.parquet(f"{path}/{QUARANTINE_PATH}").count() == 5


def test_failed_write_publishes_nothing(spark, tmp_path):
    with pytest.raises(Exception, match="lost"):
        publish_table(
            spark.range(1).select(F.raise_error("lost").cast("int").alias("id")),
            f"{tmp_path}/t",
        )
    assert not is_published(spark, f"{tmp_path}/t")


def test_next_batch_id_increments_and_abandoned_drafts_are_ignored(spark, tmp_path):
    path = f"{tmp_path}/t"
    assert next_batch_id(spark, path) == 0
    publish_table(spark.range(1), f"{path}/batch=9")
    publish_table(spark.range(1), f"{path}/batch=10")
    spark.range(7).write.parquet(f"{path}/_draft-abandoned")
    assert next_batch_id(spark, path) == 11
    assert spark.read.parquet(path).count() == 2


def test_scratch_dirs_are_unique_and_under_shared_checkpoint_dir(spark):
    assert (
        spark.conf.get("spark.checkpoint.dir")
        in create_scratch_folder(spark)
        != create_scratch_folder(spark)
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
