"""Document quality scoring using ordinal regression on hashed text features.

A single weight vector scores each text, and ordered thresholds map scores to grades:
``P(grade >= k) = sigmoid(score - threshold_k)``. Unlike one classifier per grade, this learns from all grades jointly
and guarantees monotonic cumulative probabilities.
"""

from collections.abc import Iterator
from itertools import batched, chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.words import (
    LETTERS,
    iter_bounded_slices,
    normalize_text,
    mix64,
    split_words,
)
from ledgerstar.operators.publishing import create_scratch_folder

HASH_BITS = 20
STEM_BYTES = (4, 6, 8)
# (minimum count, minimum fraction of words) thresholds. A stem emits one feature for each level it meets.
STEM_LEVELS = [(2, 0), (3, 1 / 200), (4, 1 / 50)]
LEVELS = 16
DOCUMENTS_PER_BATCH = 64

# The highest grade: a labeled document gets one point for being well written and one for being non-toxic.
CLEAN = 2

# Byte classes whose frequencies are used as style features: uppercase letters, digits, newlines and special symbols.
STYLE_BYTES = [
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b"\n",
    b"!#$%&*+/<=>@[\\]^_`{|}~",
]


class QualityModel(NamedTuple):
    """Model parameters: ascending training ``grades``, thresholds between adjacent grades, and feature weights."""

    grades: list[int]
    thresholds: np.ndarray
    weights: np.ndarray


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is predicted to be clean.

    Labels map to three ordered grades: both toxic and low quality, only one of the two, and clean. Incomplete labels
    are ignored. One fifth of the documents are flagged as ``held_out`` and excluded from training.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    )
    grade = F.col("quality") + 1 - F.col("toxic")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select(
        "doc_id", grade.alias("grade")
    )
    model = fit_quality_model(documents.filter(~F.col("held_out")), labels)
    return grade_documents(documents, model, min_grade=CLEAN).select(
        "doc_id",
        "held_out",
        "expected_grade",
        "grade_probabilities",
        "tail_probability",
        "kept",
    )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 16_000,
    max_features: int = 16_000_000,
    steps: int = 600,
    sparsity: float = 1.5,
) -> QualityModel:
    """Fit the cumulative-link model on a sample of at most ``max_documents`` labeled documents.

    ``labels`` has ``doc_id`` and an integer ``grade``. Documents are sampled in id hash order, so the sample is
    independent of partitioning. Texts are not truncated, but the sample is capped at ``max_features`` total features
    so that it fits in driver memory regardless of text length. A document with multiple labels uses the lowest grade;
    null ids and grades are dropped.

    Weights are trained with FTRL-Proximal (McMahan et al., 2013). A weight stays zero until its accumulated gradient
    exceeds ``sparsity`` times the magnitude expected by chance, which keeps long texts from accumulating noise. With
    a single grade, the model always predicts that grade; with no grades, its predictions are null.
    """
    spark = documents.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark))

    # The limit keeps the labels small enough to broadcast, which avoids shuffling the corpus.
    sampled_labels = (
        labels.dropna(subset=["doc_id", "grade"])
        .groupBy("doc_id")
        .agg(F.min(F.col("grade").cast("long")).alias("grade"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_documents)
    )

    @F.arrow_udf("array<int>")
    def hash_features(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            texts[part] for texts in batches for part in iter_bounded_slices(texts)
        ):
            doc_indices, features = _extract_features(texts)
            offsets = np.searchsorted(doc_indices, np.arange(len(texts) + 1))
            yield pa.ListArray.from_arrays(
                offsets.astype(np.int32), features.astype(np.int32)
            )

    train_df = (
        documents.select("doc_id", F.col("text").cast("string"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("features", hash_features("text"))
        .groupBy("doc_id", "grade")
        .agg(F.min("features").alias("features"))
        .checkpoint()
    )
    sizes = np.array(
        sorted(train_df.select(F.xxhash64("doc_id"), F.size("features")).collect()),
        np.int64,
    ).reshape(-1, 2)
    hash_cutoff = sizes[np.cumsum(sizes[:, 1]) <= max_features, 0].max(
        initial=-(1 << 63)
    )
    sample = train_df.filter(F.xxhash64("doc_id") <= int(hash_cutoff)).toArrow()
    grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)
    weights = np.zeros(1 << HASH_BITS, np.float32)
    cumulative_counts = np.cumsum(np.bincount(levels))[:-1]
    thresholds = np.log(cumulative_counts / (len(levels) - cumulative_counts))
    if len(grades) < 2:
        return QualityModel(grades.tolist(), thresholds, weights)

    examples = sample["features"].combine_chunks()
    id_order = np.argsort(sample["doc_id"].to_numpy())
    rng, learning_rate = np.random.default_rng(0), 1.5
    ftrl_z = np.zeros_like(weights)
    grad_sq = np.zeros_like(weights)
    threshold_grad_sq = np.ones_like(thresholds)
    epochs = (batched(rng.permutation(id_order), DOCUMENTS_PER_BATCH) for _ in count())
    for rows in map(np.array, islice(chain.from_iterable(epochs), steps)):
        batch = examples.take(rows)
        doc_indices = batch.value_parent_indices().to_numpy()
        encoded = batch.flatten().dictionary_encode()
        active, features = encoded.dictionary.to_numpy(), encoded.indices.to_numpy()
        scores = np.bincount(doc_indices, weights[active][features], len(rows))
        score_gradient, threshold_gradient = cumulative_link_gradient(
            scores, levels[rows], thresholds
        )

        gradient = np.bincount(features, score_gradient[doc_indices])
        grad_norm = np.sqrt(grad_sq[active] + gradient**2)
        ftrl_z[active] += (
            gradient
            - (grad_norm - np.sqrt(grad_sq[active])) / learning_rate * weights[active]
        )
        grad_sq[active] = grad_norm**2
        soft_thresholded = np.maximum(
            np.abs(ftrl_z[active]) - 1 - sparsity * grad_norm, 0
        )
        weights[active] = (
            -np.sign(ftrl_z[active])
            * soft_thresholded
            * learning_rate
            / (1 + grad_norm)
        )

        threshold_grad_sq += threshold_gradient**2
        thresholds -= learning_rate * threshold_gradient / np.sqrt(threshold_grad_sq)
        min_gaps = 0.01 * np.arange(len(thresholds))
        thresholds = np.maximum.accumulate(thresholds - min_gaps) + min_gaps
    return QualityModel(grades.tolist(), thresholds, weights)


def cumulative_link_gradient(
    scores: np.ndarray, levels: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood of ``levels`` with respect to scores and thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = edges[levels], edges[levels + 1]
    p_below = (1 + np.tanh((lower - scores) / 2)) / 2
    p_above = (1 + np.tanh((scores - upper) / 2)) / 2
    gap_term = 1 / np.expm1(upper - lower)
    edge_grad = np.bincount(levels, p_below + gap_term, len(edges)) - np.bincount(
        levels + 1, p_above + gap_term, len(edges)
    )
    return p_above - p_below, edge_grad[1:-1]


def grade_documents(
    documents: DataFrame,
    model: QualityModel,
    min_grade: int,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score the full ``text`` of each document in a single pass with no shuffle.

    Adds ``grade_probabilities`` (ordered as the model's grades), ``expected_grade``, ``tail_probability`` (the
    probability of at least ``min_grade``) and ``kept`` (whether that meets ``min_probability``). Input columns with
    these names are overwritten; all other columns and all rows, including duplicates, are preserved. Null text is
    scored as an empty string. A model with no grades returns null predictions and keeps every row.
    """
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(model.weights)

    @F.arrow_udf("double")
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            texts[part] for texts in batches for part in iter_bounded_slices(texts)
        ):
            doc_indices, features = _extract_features(texts)
            yield pa.array(
                np.bincount(doc_indices, broadcast_weights.value[features], len(texts)),
                pa.float64(),
            )

    score = score_texts(F.col("text").cast("string"))
    one_or_null = F.lit(1.0 if model.grades else None).cast("double")
    tail_probs = [
        one_or_null,
        *[
            (1 + F.tanh((score - float(threshold)) / 2)) / 2
            for threshold in model.thresholds
        ],
        one_or_null * 0,
    ]
    grade_probs = [
        tail_probs[level] - tail_probs[level + 1] for level in range(len(model.grades))
    ]
    tail_probability = tail_probs[sum(grade < min_grade for grade in model.grades)]
    return documents.withColumns(
        {
            "grade_probabilities": F.array(*grade_probs).cast("array<double>"),
            "expected_grade": sum(
                (grade * prob for grade, prob in zip(model.grades, grade_probs)),
                one_or_null * 0,
            ),
            "tail_probability": tail_probability,
            "kept": F.coalesce(tail_probability >= min_probability, F.lit(True)),
        }
    )


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Extract distinct word, frequent-stem, length and style features as (text indices, features), sorted by text."""

    def count_features(
        doc_indices: np.ndarray, hashes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = doc_indices << HASH_BITS | (hashes >> np.uint64(64 - HASH_BITS)).view(
            np.int64
        )
        keys, counts = np.unique(keys, return_counts=True)
        return keys >> HASH_BITS, keys & (1 << HASH_BITS) - 1, counts

    words = split_words(normalize_text(texts), LETTERS)
    doc_indices = words.owners()
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_words = np.maximum(np.diff(words.bounds), 1)
    feature_groups = [(doc_indices, hashes)]
    for size in STEM_BYTES:
        eligible = np.flatnonzero(lengths >= size)
        stem_docs, stems, counts = count_features(
            doc_indices[eligible], mix64(words.bytes_at(words.starts[eligible], size))
        )
        for level, (min_count, min_fraction) in enumerate(STEM_LEVELS):
            frequent = np.flatnonzero(
                (counts >= min_count) & (counts >= min_fraction * n_words[stem_docs])
            )
            stem_docs, stems, counts = (
                stem_docs[frequent],
                stems[frequent],
                counts[frequent],
            )
            feature_groups.append(
                (stem_docs, mix64((stems * len(STEM_LEVELS) + level).view(np.uint64)))
            )

    same_doc = doc_indices[1:] == doc_indices[:-1]
    bigram_docs, _, _ = count_features(
        doc_indices[1:][same_doc], (hashes[1:] * np.uint64(3) + hashes[:-1])[same_doc]
    )
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    sizes = np.array([len(text) for text in encoded])
    other_bytes = [
        [len(text.translate(None, byte_class)) for text in encoded]
        for byte_class in STYLE_BYTES
    ]
    metrics = [
        np.log2(n_words) / 8,
        np.bincount(doc_indices, lengths, len(texts)) / n_words / 16,
        1 - (np.bincount(bigram_docs, minlength=len(texts)) + 1) / n_words,
        *np.sqrt((sizes - np.array(other_bytes)) / np.maximum(sizes, 1)),
    ]
    # Thermometer encoding: a metric in [0, 1] activates one feature for each level it meets.
    metric, text, level = np.nonzero(
        np.array(metrics)[:, :, None] * LEVELS >= np.arange(LEVELS)
    )
    feature_groups.append((text, mix64(~(metric * LEVELS + level).astype(np.uint64))))
    return count_features(*map(np.concatenate, zip(*feature_groups)))[:2]
