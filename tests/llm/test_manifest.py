from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerstar.llm import manifest
from ledgerstar.llm.manifest import (
    read_manifest,
    verified_documents,
    verify_documents,
    write_manifest,
)
from tests.llm.plain_merkle import compute_root_from_proof, leaf, reference_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
CONFLICTING_COLUMNS = [
    "tree",
    "digest",
    "position",
    "width",
    "claimed",
    "proof",
    "copies",
    "task",
    "row",
    "a.b",
]


@pytest.fixture(scope="module")
def table(spark):
    def make_df(rows):
        return spark.createDataFrame(rows, SCHEMA).withColumns(
            dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
        )

    return make_df


def get_proof_fields(row):
    return row.leaf, row.subroot, row.root, list(map(tuple, row.proof))


@pytest.mark.parametrize(("arity", "stride"), [(3, 2), (2, 3)])
def test_proofs_match_reference_trees_across_source_sizes(
    spark, table, tmp_path, arity, stride
):
    # These sizes end in full and partial sibling groups on stored and regenerated levels.
    # The two non-ASCII source names would sort in the opposite order in UTF-16.
    sizes = {None: 2, "": 1, "hot": 250, "Ａ": 9, "\U0001f600": 10} | {
        f"s{size}": size for size in (1, 3, 4, 8, 28)
    }
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [
        (i * 7919 % 1000 - 500, source, "en", 5, f"téxt {i}")
        for i, source in enumerate(sources)
    ]
    rows += [
        (600, "s1", None, None, None),
        (601, "s1", "-", 0, ""),
        (602, "long", "en", 1, "word\n" * 300_000),
    ]
    rows += [
        (None, "s3", "en", 1, "a"),
        (None, "s3", "en", 1, "b"),
        (603, "s4", "en", 1, "a"),
        (603, "s4", "de", 1, "a"),
    ]
    rows += [rows[20]] * 30
    # Disable partition coalescing so that multiple tasks number the rows of the large source.
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")

    saved_manifest = write_manifest(
        session.createDataFrame(rows, SCHEMA), str(tmp_path), arity, stride
    )
    results = verify_documents(
        table(rows), read_manifest(spark, str(tmp_path))
    ).collect()
    expected = reference_manifest(rows, arity)
    row_counts = Counter(rows)
    assert sorted((get_proof_fields(row), row.copies) for row in results) == sorted(
        (expected[row], row_counts[row]) for row in row_counts
    )
    assert all(
        row.verified and row.folded_root == saved_manifest.root for row in results
    )
    assert [
        level.agg(F.max("width")).first()[0] for level in saved_manifest.document_levels
    ][:2] == [280, -(-280 // arity**stride)]


def test_tampered_and_unknown_rows_fail_without_affecting_other_proofs(table, tmp_path):
    rows = [(doc_id, f"s{doc_id % 2}", "en", 3, f"a\n{doc_id}") for doc_id in range(30)]
    saved_manifest = write_manifest(table(rows), str(tmp_path), stride=1)
    expected = reference_manifest(rows, 3)
    # Synthetic data: more tampered versions of document 4 than a subtree has leaves, and two rows not in the manifest.
    tampered = [(4, "s0", "en", 3, f"forged {i}") for i in range(10)] + [
        (4, "moved", "en", 3, "a\n4")
    ]
    unknown = [(99, "s0", "en", 3, "new"), (None, None, None, None, None)]
    results = verify_documents(
        table([*rows[5:12], *tampered, *unknown]), saved_manifest
    ).collect()

    assert (
        sorted(row.doc_id for row in results if row.verified) == list(range(5, 12))
        and len(results) == 20
    )
    changed = [row for row in results if row.doc_id == 4]
    assert all(get_proof_fields(row) == expected[rows[4]] for row in changed)
    assert {row.folded_root for row in changed} == {
        compute_root_from_proof(leaf(row), expected[rows[4]][3]) for row in tampered
    }
    assert [row.proof for row in results if row.doc_id in (99, None)] == [None, None]


def test_single_document_is_its_own_root_and_empty_table_has_no_root(table, tmp_path):
    row = (1, "s", "en", 1, "x")
    (result,) = verify_documents(
        table([row]), write_manifest(table([row]), f"{tmp_path}/one")
    ).collect()
    assert (
        get_proof_fields(result) == (leaf(row), leaf(row), leaf(row), [])
        and result.verified
    )

    empty_manifest = write_manifest(table([]), f"{tmp_path}/none")
    assert (
        empty_manifest.root is None
        and verify_documents(table([]), empty_manifest).isEmpty()
    )
    assert [
        row.verified for row in verify_documents(table([row]), empty_manifest).collect()
    ] == [False]


def test_resumed_run_reuses_leaves_and_stores_no_intermediate_levels(
    spark, sample_dir, tmp_path, stop_once
):
    stop_once(manifest, "sources/level-0")
    with pytest.raises(ConnectionError):
        verified_documents(spark, sample_dir, str(tmp_path))
    leaf_files = set((tmp_path / "arity-3/documents/level-0").iterdir())

    results = verified_documents(spark, sample_dir, str(tmp_path)).collect()
    rows = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .select(*manifest.LEAF_FIELDS)
        .collect()
    )
    expected = reference_manifest(list(map(tuple, rows)), 3)
    assert {row.doc_id: get_proof_fields(row) for row in results} == {
        row[0]: proof for row, proof in expected.items()
    }
    assert set((tmp_path / "arity-3/documents/level-0").iterdir()) == leaf_files
    assert sorted(
        level.name for level in (tmp_path / "arity-3/documents").iterdir()
    ) == ["level-0", "level-6"]
