"""Tests for the toxicity classifier. Texts defined here are synthetic, built from nonsense words and mild insults."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ledgerstar.llm import toxicity
from ledgerstar.llm.toxicity import (
    document_toxicity,
    fit_toxicity_model,
    score_toxicity,
)

LABELS_SCHEMA = "doc_id long, toxic int, score string"
INSULTS = ["blockhead", "nincompoop", "dummköpfe"]


def make_random_text(rng, extra_words=()):
    words = [
        "".join(
            rng.choices(
                ["ta", "ri", "mon", "el", "su", "va", "ken"], k=rng.randint(1, 3)
            )
        )
        for _ in range(60)
    ]
    return " ".join(rng.sample([*words, *extra_words], len(words) + len(extra_words)))


@pytest.fixture(scope="module")
def examples(spark, make_documents):
    rng = random.Random(0)
    texts = [
        (
            doc_id,
            make_random_text(rng, rng.choices(INSULTS, k=2) if doc_id % 5 == 0 else []),
        )
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0), "extra") for doc_id in range(400)]
    edge_case_texts = [(400, None), (None, "x"), texts[0]]
    edge_case_labels = [(400, 0, ""), (None, 1, ""), (1, None, ""), (0, 0, "")]
    return make_documents(texts + edge_case_texts), spark.createDataFrame(
        labels + edge_case_labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_toxicity_model(*examples)


def test_classifies_held_out_documents(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    rows = {row.doc_id: row for row in document_toxicity(spark, data_dir).collect()}
    assert len(rows) == pq.read_metadata(f"{data_dir}/documents.parquet").num_rows
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, row in rows.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in rows.values()
    )
    labels = [
        row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
        if rows[row["doc_id"]].held_out
    ]
    positive_rates = [
        np.mean(
            [rows[row["doc_id"]].predicted for row in labels if row["toxic"] == label]
        )
        for label in (0, 1)
    ]
    assert positive_rates[0] < 0.01 and positive_rates[1] > 0.9


def test_detects_unseen_misspellings_via_ngrams(make_documents, model):
    rng = random.Random(1)
    misspellings = ["blokhead", "BLOCKHEADS", "nincomp00p", "ninncompoop", "dumköpfe"]
    texts = [(1, make_random_text(rng, [word] * 3)) for word in misspellings] + [
        (0, make_random_text(rng, ["unheard"] * 3)) for _ in range(20)
    ]
    assert all(
        row.predicted == row.doc_id
        for row in score_toxicity(make_documents(texts), model).collect()
    )


def test_score_matches_softmax_of_mean_embedding(make_documents, model):
    def get_subword_ids(word):
        chars = [ord(char) for char in f"<{word}>"]
        hashes = toxicity.split_words(pa.array([word])).hashes().tolist()
        for width in toxicity.NGRAM_CHARS:
            for ngram in (
                chars[start : start + width] for start in range(len(chars) - width + 1)
            ):
                hashes.append(
                    sum(
                        c * toxicity.KARP_RABIN_BASE**power
                        for power, c in enumerate(ngram[::-1])
                    )
                    % 2**64
                )
        return (
            toxicity.mix64(np.array(hashes, np.uint64))
            >> np.uint64(64 - toxicity.HASH_BITS)
        ).tolist()

    texts = dict(
        enumerate(
            [
                make_random_text(random.Random(2), extra)
                for extra in ([], ["blokhead"], ["dummköpfe", "a"])
            ]
        )
    )
    vectors = dict(zip(model.vocabulary.tolist(), model.embeddings))
    for row in score_toxicity(make_documents(texts.items()), model).collect():
        subwords = [
            subword
            for word in texts[row.doc_id].split()
            for subword in get_subword_ids(word)
        ]
        mean = sum((vectors.get(subword, 0) for subword in subwords), np.zeros(8)) / (
            len(subwords) + toxicity.BLANK_SUBWORDS
        )
        exp_logits = np.exp(mean @ model.weights + model.bias)
        assert row.score == pytest.approx(exp_logits[1] / exp_logits.sum(), rel=1e-4)


def test_handles_edge_case_rows_and_does_not_truncate_long_text(make_documents, model):
    long_text = "tari monel " * 200_000
    texts = [
        (1, None),
        (2, ""),
        (3, "?! ..."),
        (None, "tari"),
        (None, "tari"),
        (4, long_text),
    ]
    documents_df = make_documents([*texts, (5, long_text + "blockhead " * 40_000)])
    scored_df = score_toxicity(documents_df, model)
    assert scored_df.columns == [*documents_df.columns, "predicted"]
    rows = sorted(scored_df.collect(), key=lambda row: row.doc_id or 0)
    assert [row.predicted for row in rows] == [0, 0, 0, 0, 0, 0, 1]
    assert (
        rows[0].score == rows[1].score
        and rows[2].score == rows[3].score == rows[4].score
    )
    assert score_toxicity(make_documents([]), model).isEmpty()


def test_fit_respects_sample_limits_and_is_independent_of_partitioning(
    examples, model, monkeypatch
):
    documents_df, labels_df = examples
    refit_model = fit_toxicity_model(
        documents_df.repartition(7), labels_df.repartition(2)
    )
    assert all(np.array_equal(*values) for values in zip(model, refit_model))

    monkeypatch.setattr(
        toxicity,
        "train",
        lambda texts, labels, share: (texts.to_pylist(), labels.tolist()),
    )
    assert (
        sorted(fit_toxicity_model(documents_df, labels_df, max_documents=10)[1])
        == [0] * 5 + [1] * 5
    )
    assert (
        3000
        < len(
            "".join(
                fit_toxicity_model(documents_df, labels_df, max_bytes=5000)[0]
            ).encode()
        )
        <= 5000
    )


@pytest.mark.parametrize(
    ("labels", "predicted"), [([], 0), ([(1, 0, "")], 0), ([(1, 1, "")], 1)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(
    spark, make_documents, labels, predicted
):
    documents_df = make_documents([(1, "tari"), (2, "blockhead")])
    model = fit_toxicity_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    ((score, is_toxic),) = (
        score_toxicity(documents_df, model)
        .select("score", "predicted")
        .distinct()
        .collect()
    )
    assert 0 < score < 1 and is_toxic == predicted
