import re
import zlib
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerstar.llm.language import (
    document_languages,
    fit_language_model,
    forward_backward,
    identify_languages,
)
from tests.llm.plain_models import compute_language_shares


@pytest.fixture(scope="module")
def documents(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="module")
def model(documents):
    return fit_language_model(documents.filter(F.col("doc_id") % 2 == 0))


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(1)
    scores = rng.normal(0, 2, (3, 7))
    transitions = rng.normal(0, 2, (3, 3))
    is_start = np.array([1, 0, 0, 0, 1, 1, 0], bool)
    marginals = np.zeros((3, 7))
    transition_counts = np.zeros((3, 3))
    for labels in product(range(3), repeat=7):
        label_pairs = [(labels[i - 1], labels[i]) for i in range(7) if not is_start[i]]
        weight = np.exp(
            scores[labels, range(7)].sum()
            + sum(transitions[pair] for pair in label_pairs)
        )
        marginals[labels, range(7)] += weight
        for pair in label_pairs:
            transition_counts[pair] += weight
    actual_marginals, actual_transition_counts = forward_backward(
        scores, transitions, is_start
    )
    assert np.allclose(actual_marginals, marginals / marginals[:, 0].sum(), atol=1e-5)
    assert np.allclose(
        actual_transition_counts, transition_counts / marginals[:, 0].sum(), atol=1e-5
    )


def test_forward_backward_propagates_evidence_across_long_sequence():
    scores = np.zeros((2, 1000))
    scores[1, 500] = 20
    marginals, _ = forward_backward(scores, 8 * np.eye(2), np.arange(1000) == 0)
    assert np.allclose(
        marginals[1], (1 + np.tanh(4) ** np.abs(np.arange(1000) - 500)) / 2, atol=1e-3
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir, documents):
    rows = document_languages(spark, sample_dir).join(documents, "doc_id").collect()
    assert len(rows) == documents.count() and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_predictions_match_reference_implementation(
    spark, sample_dir, documents, sample_texts
):
    model = fit_language_model(
        documents.filter(F.crc32(F.col("doc_id").cast("string")) % 5 != 0)
    )
    rows = [
        row
        for row in document_languages(spark, sample_dir).collect()
        if row.held_out and row.lang_pred != "und"
    ]
    assert len(rows) > 150
    for row in rows:
        shares = compute_language_shares(sample_texts[row.doc_id], model)
        assert row.lang_pred == max(shares, key=shares.get)
        assert row.score == pytest.approx(shares[row.lang_pred], abs=1e-5)


def test_labels_words_in_code_switched_text(documents, model, make_documents):
    unseen = (
        documents.filter((F.col("doc_id") % 2 == 1) & (F.length("text") > 1500))
        .orderBy(F.hash("doc_id"))
        .take(120)
    )
    segments = [
        (re.findall(r"[^\W\d_]+", row.text)[100:112], row.lang) for row in unseen
    ]
    text = " ".join(word for words, _ in segments for word in words)
    [row] = identify_languages(make_documents([(1, text)]), model).collect()
    labels = [span.lang for span in row.spans for _ in range(span.length)]
    assert (
        np.mean(np.array(labels) == [lang for words, lang in segments for _ in words])
        > 0.93
    )
    assert (np.diag(model.transitions) == model.transitions.max(axis=1)).all()


def test_model_and_scores_are_independent_of_partitioning(documents, model):
    refit_model = fit_language_model(
        documents.filter(F.col("doc_id") % 2 == 0).repartition(5)
    )
    assert np.array_equal(refit_model.weights, model.weights)
    base_df, shuffled_df = (
        identify_languages(df, model) for df in (documents, documents.repartition(5))
    )
    assert dict(base_df.select("doc_id", "score").collect()) == dict(
        shuffled_df.select("doc_id", "score").collect()
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_text(
    documents, model, make_documents
):
    longest = dict(
        documents.groupBy("lang").agg(F.max_by("text", F.length("text"))).collect()
    )
    head, tail = model.languages[:2]
    sizes = {head: 200_000, tail: 2_500_000}
    long_text = "".join(
        f"{longest[lang]} " * (size // len(longest[lang]))
        for lang, size in sizes.items()
    )
    texts = [
        (1, None),
        (2, ""),
        (3, "12 — ½ …"),
        (4, long_text),
        (None, longest[head]),
        (None, longest[head]),
        (5, "字"),
    ]
    rows = identify_languages(make_documents(texts), model).collect()
    assert [(row.lang_pred, row.score, row.spans) for row in rows[:3]] == [
        ("und", 0, [])
    ] * 3
    assert [row.lang_pred for row in rows[3:6]] == [tail, head, head] and rows[
        6
    ].lang_pred in model.languages
    assert identify_languages(make_documents([]), model).isEmpty()


@pytest.mark.parametrize(("lang", "expected"), [(None, "und"), ("xx", "xx")])
def test_fit_handles_zero_or_one_language(make_documents, lang, expected):
    df = make_documents([(1, "word"), (2, None)]).withColumn(
        "lang", F.lit(lang).cast("string")
    )
    rows = identify_languages(df, fit_language_model(df)).collect()
    assert [row.lang_pred for row in rows] == [expected, "und"]


def test_fit_learns_rare_languages_among_hundreds(spark):
    # Synthetic languages: each has a single word, which is also its name.
    names = ["".join(letters) for letters in product("abcdef", repeat=3)]
    rows = [
        (doc_id, f"{name} " * 20, name)
        for doc_id, name in enumerate([*names, *names[:200]])
    ]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string").coalesce(
        1
    )
    model = fit_language_model(df)
    assert model.languages == names
    assert all(
        row.lang_pred == row.lang and row.score > 0.5
        for row in identify_languages(df, model).collect()
    )


def test_fit_samples_passage_with_letters_per_language_or_raises(spark):
    # Synthetic languages: in every other one, a long run of digits precedes the words.
    names = [letter * 3 for letter in "abcdefghijklmnopqrstuvwx"]
    texts = {
        name: "1 " * 5000 * (i % 2) + f"{name} " * 20 for i, name in enumerate(names)
    }
    rows = [(doc_id, texts[name], name) for doc_id, name in enumerate(names * 20)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_language_model(df, max_passages=len(names))
    assert all(
        row.lang_pred == row.lang for row in identify_languages(df, model).collect()
    )
    with pytest.raises(ValueError, match="raise max_passages"):
        fit_language_model(df, max_passages=len(names) - 1)
