import random

import numpy as np
import pytest

from ledgerstar.llm.quality import (
    cumulative_link_gradient,
    document_quality,
    fit_quality_model,
    grade_documents,
)
from tests.llm.plain_models import grade_probabilities

RATINGS_SCHEMA = "doc_id long, grade int"


def test_gradient_matches_finite_differences():
    levels = np.array([0, 1, 2, 3, 1])
    values = np.array([0.3, -2, 1, 0.5, 4, -1, 0.2, 2])

    def loss(params):
        cumulative_probs = 1 / (
            1 + np.exp(params[:5, None] - [-np.inf, *params[5:], np.inf])
        )
        return -np.log(np.diff(cumulative_probs)[range(5), levels]).sum()

    expected = [
        (loss(values + step) - loss(values - step)) / 2e-6 for step in 1e-6 * np.eye(8)
    ]
    assert np.allclose(
        np.concatenate(cumulative_link_gradient(values[:5], levels, values[5:])),
        expected,
        atol=1e-5,
    )


def test_predicts_five_ordinal_grades_on_unseen_texts(spark, make_documents):
    rng = random.Random(1)
    quality_words = ["lucid", "sourced", "thorough", "novel"]
    filler_words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(300)]
    grades = {doc_id: 1 + doc_id % 5 for doc_id in range(1000)}
    texts = [
        (
            doc_id,
            " ".join(
                rng.choices(filler_words, k=rng.randrange(10, 40))
                + rng.sample(quality_words, grade - 1)
            ),
        )
        for doc_id, grade in grades.items()
    ]
    model = fit_quality_model(
        make_documents(texts),
        spark.createDataFrame(list(grades.items())[:800], RATINGS_SCHEMA),
    )
    assert model.grades == [1, 2, 3, 4, 5] and (np.diff(model.thresholds) > 0).all()

    rows = grade_documents(make_documents(texts[800:]), model, min_grade=4).collect()
    assert np.mean([abs(row.expected_grade - grades[row.doc_id]) for row in rows]) < 0.3
    assert np.mean([row.kept == (grades[row.doc_id] >= 4) for row in rows]) > 0.95
    for row in rows:
        assert min(row.grade_probabilities) >= 0 and sum(
            row.grade_probabilities
        ) == pytest.approx(1)
        assert row.tail_probability == pytest.approx(sum(row.grade_probabilities[3:]))


def test_grades_match_reference_implementation(spark, sample_dir, sample_texts):
    documents_df, labels_df = (
        spark.read.parquet(f"{sample_dir}/{name}.parquet")
        for name in ("documents", "labels")
    )
    ratings_df = labels_df.selectExpr("doc_id", "quality + 1 - toxic AS grade")
    model = fit_quality_model(
        documents_df.filter("crc32(string(doc_id)) % 5 != 0"), ratings_df
    )
    rows = document_quality(spark, sample_dir).collect()
    assert len(rows) == len(sample_texts) and {row.kept for row in rows} == {
        True,
        False,
    }
    for row in rows:
        expected = grade_probabilities(sample_texts[row.doc_id] or "", model)
        assert row.grade_probabilities == pytest.approx(expected, abs=1e-6)
        assert row.expected_grade == pytest.approx(
            np.dot(model.grades, expected), abs=1e-6
        )
        assert row.kept == (expected[-1] >= 0.5)


def test_keeps_clean_and_rejects_low_quality_or_toxic_held_out_documents(
    spark, sample_dir
):
    data_dir = sample_dir.removesuffix("0.01") + "0.1"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = [
        row
        for row in document_quality(spark, data_dir).join(labels_df, "doc_id").collect()
        if row.held_out
    ]
    assert np.mean([row.kept for row in rows if row.quality and not row.toxic]) > 0.97
    assert np.mean([row.kept for row in rows if not row.quality]) < 0.1
    assert np.mean([row.kept for row in rows if row.toxic]) < 0.1


@pytest.mark.parametrize(
    ("ratings", "grades"),
    [
        ([], []),
        ([(1, 3), (1, 7), (None, 1), (2, None)], [3]),
        ([(1, 0), (2, 0), (3, 1), (4, 1)], [0, 1]),
    ],
)
def test_handles_edge_case_rows_and_sparse_ratings(
    spark, make_documents, ratings, grades
):
    df = make_documents(
        [
            (1, None),
            (2, ""),
            (3, "fine words"),
            (3, "fine words"),
            (4, "fine " * 500_000),
            (None, "字"),
        ]
    )
    model = fit_quality_model(df, spark.createDataFrame(ratings, RATINGS_SCHEMA))
    rows = grade_documents(df, model, min_grade=1).collect()
    assert model.grades == grades and len(rows) == 6
    assert rows[0].expected_grade == rows[1].expected_grade and rows[2] == rows[3]
    assert [row.kept for row in rows[:5]] == [len(grades) < 2] * 2 + [True] * 3
    assert grade_documents(make_documents([]), model, min_grade=1).isEmpty()
