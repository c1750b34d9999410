import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerstar.llm.packing import assemble_sequences

FILTER_STAGES = corpus_pipeline.STAGES[:-1]


def test_each_stage_drops_expected_documents_and_rerun_skips_completed_stages(
    spark, sample_dir, tmp_path, monkeypatch
):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    seed_doc = documents_df.orderBy(
        F.size(F.array_distinct(F.split("text", " "))).desc()
    ).first()
    words = seed_doc.text.split()[::-1]
    benchmark_text = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"][0].as_py()
    multiline_text = "\n".join(
        " ".join(words[start : start + 9]) for start in range(0, 90, 9)
    )
    synthetic_docs = {
        -7: multiline_text,
        -6: " ".join(words[100:900]),
        -5: "12345 !!!",
        -4: multiline_text,
        -3: "  ".join(words[100:900]),
        -2: " ".join(
            [
                *words[1000:1100],
                *benchmark_text.split()[8:],
                *benchmark_text.split()[:8],
            ]
        ),
    }
    synthetic_df = spark.createDataFrame(
        [
            (doc_id, text, None, "test", len(text))
            for doc_id, text in synthetic_docs.items()
        ],
        documents_df.schema,
    )
    documents_df.union(synthetic_df).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{sample_dir}/benchmark.parquet").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    pieces = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").collect()
    remaining_ids = set(synthetic_docs)
    for (name, _), removed_id in zip(FILTER_STAGES, [-5, -4, -3, -2]):
        stage_output = pq.read_table(f"{tmp_path}/out/{name}")
        remaining_ids.remove(removed_id)
        assert stage_output.column_names == documents_df.columns
        assert {
            doc_id for doc_id in stage_output["doc_id"].to_pylist() if doc_id < 0
        } == remaining_ids
    assert len(stage_output) > 0.8 * documents_df.count() and all(
        row["n_chars"] == len(row["text"]) for row in stage_output.to_pylist()
    )
    assert {piece.doc_id for piece in pieces} == set(stage_output["doc_id"].to_pylist())

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out").count() == len(
        pieces
    )


@pytest.mark.parametrize(
    ("stage", "expected"),
    [
        (corpus_pipeline.keep_identified_languages, [0, 3, 3, 4]),
        (corpus_pipeline.remove_repeated_lines, [0, 1, 2, 3, 3, 4]),
        (corpus_pipeline.keep_one_of_near_duplicates, [0, 1, 3, 4]),
        (corpus_pipeline.drop_benchmark_leaks, [0, 1, 2, 3, 3, 4]),
    ],
)
def test_stage_handles_edge_case_rows_and_conflicting_columns(
    spark, sample_dir, make_documents, stage, expected
):
    rows = [
        (1, None),
        (2, ""),
        (3, "two\nlines"),
        (3, "two\nlines"),
        (4, "long " * 200_000),
        (None, "no id"),
    ]
    documents_df = make_documents(rows).withColumn(
        "lang", F.when(F.col("doc_id") == 3, "en")
    )
    result_df = stage(spark, documents_df, sample_dir)
    assert result_df.dtypes == documents_df.dtypes
    rows = result_df.collect()
    unfiltered_df = (
        documents_df.withColumn("lang", F.lit("en"))
        if stage is corpus_pipeline.keep_identified_languages
        else documents_df
    )
    assert sorted(row.doc_id or 0 for row in rows) == expected and set(rows) <= set(
        unfiltered_df.collect()
    )


def test_packing_handles_edge_case_rows_and_conflicting_columns(
    spark, sample_dir, make_documents
):
    rows = [
        (1, None),
        (2, ""),
        (3, "two lines"),
        (3, "two lines"),
        (4, "long " * 10_000),
        (None, "no id"),
    ]
    pieces_df = corpus_pipeline.pack_into_sequences(
        spark, make_documents(rows), sample_dir
    )
    lengths = sorted((piece.doc_id or 0, piece.length) for piece in pieces_df.collect())
    assert lengths == [
        (0, 3),
        (1, 1),
        (2, 1),
        (3, 3),
        (3, 3),
        (4, 1809),
        (4, 4096),
        (4, 4096),
    ]
    unassigned_df = pieces_df.withColumn("sequence_id", F.lit(None).cast("long"))
    assert sorted(
        row.n_tokens
        for row in assemble_sequences(pieces_df.union(unassigned_df)).collect()
    ) == [1820, 4096, 4096]
    assert assemble_sequences(pieces_df.limit(0)).isEmpty()


def test_line_dedup_does_not_mask_contamination_or_near_duplicates_and_cli_can_be_rerun(
    spark, sample_dir, tmp_path
):
    documents_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    seed_doc = (
        documents_df.filter("lang = 'en'")
        .orderBy(F.size(F.array_distinct(F.split("text", " "))).desc())
        .first()
    )
    words = seed_doc.text.split()[::-1]
    benchmark_words = [f"question{i}" for i in range(40)]
    lines = [" ".join(words[start : start + 20]) for start in range(0, 2000, 20)]
    benchmark_lines = [
        " ".join(benchmark_words[start : start + 8]) for start in range(0, 40, 8)
    ]
    synthetic_docs = {
        -6: "\n".join(lines[:60]),
        -5: "\n".join([*lines[:30], f"changed {lines[30]}", *lines[31:60]]),
        -4: "\n".join([*lines[60:70], *benchmark_lines[:2]]),
        -3: "\n".join([*lines[70:80], *benchmark_lines[2:4]]),
        -2: "\n".join([*lines[80:90], *benchmark_lines]),
        -1: f"{lines[90]} define photosynthesis precisely {lines[91]}",
    }
    synthetic_df = spark.createDataFrame(
        [(doc_id, text, None, "test", 0) for doc_id, text in synthetic_docs.items()],
        documents_df.schema,
    )
    documents_df.union(synthetic_df).write.parquet(f"{tmp_path}/documents.parquet")
    benchmark_items = [
        (1, " ".join(benchmark_words)),
        (2, "Define photosynthesis precisely"),
    ]
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    for _ in range(2):
        corpus_pipeline.main([str(tmp_path), f"{tmp_path}/out", "--languages", "en"])
    line_deduped, decontaminated = (
        pq.read_table(f"{tmp_path}/out/{name}")
        for name in ("line_dedup", "benchmark_decontamination")
    )
    assert set(synthetic_docs) <= set(line_deduped["doc_id"].to_pylist()) and set(
        decontaminated["lang"].to_pylist()
    ) == {"en"}
    assert (
        set(synthetic_docs) & set(decontaminated["doc_id"].to_pylist()) == {-6, -4, -3}
        and 400 < len(decontaminated) < 650
    )


def test_line_dedup_shuffles_text_once(spark, sample_dir, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    deduped_df = corpus_pipeline.remove_repeated_lines(
        session, session.read.parquet(f"{sample_dir}/documents.parquet"), sample_dir
    )
    deduped_df.collect()
    deduped_df.explain()
    assert re.search(r"ReusedExchange \[[^\]]*text#", capsys.readouterr().out)


def test_drops_duplicate_with_blank_lines_between_paragraphs(
    spark, sample_dir, make_documents
):
    text = "\n\n".join(f"paragraph {i}" for i in range(40))
    deduped_df = corpus_pipeline.remove_repeated_lines(
        spark, make_documents([(1, text), (2, text)]), sample_dir
    )
    assert [(row.doc_id, row.text) for row in deduped_df.collect()] == [(1, text)]


def test_empty_corpus_produces_empty_output(spark, sample_dir, tmp_path):
    for table in ("documents", "benchmark"):
        spark.read.parquet(f"{sample_dir}/{table}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_language_stage_evaluates_udf_once(spark, sample_dir, make_documents, capsys):
    documents_df = make_documents([(1, "some words")]).withColumn("lang", F.lit("en"))
    corpus_pipeline.keep_identified_languages(spark, documents_df, sample_dir).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
