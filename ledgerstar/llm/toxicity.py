"""Toxicity classification with a bag-of-subwords model: averaged embeddings followed by a linear softmax layer.

Each word is represented by itself and its character n-grams (Bojanowski et al., 2017), and each text by the average of
its subword embeddings (Joulin et al., 2017). The embeddings and the softmax layer are trained jointly. An obfuscated
spelling not seen in training still shares most n-grams, and therefore most embeddings, with the original word.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.words import (
    KARP_RABIN_BASE,
    LETTERS_AND_DIGITS,
    iter_bounded_slices,
    concatenated_ranges,
    normalize_text,
    mix64,
    split_words,
)
from ledgerstar.operators.publishing import create_scratch_folder

NGRAM_CHARS = range(3, 7)
HASH_BITS = 22
# Pad every bag with this many zero-vector subwords (about ten words) so one n-gram cannot flag a short text as toxic.
BLANK_SUBWORDS = 150
# Minimum z-score of a subword's association with one label for it to be included in the vocabulary.
MIN_SURPRISE = 2.5
THRESHOLD = 0.3


class ToxicityModel(NamedTuple):
    """Model parameters: one ``embeddings`` row per subword in the sorted ``vocabulary``, and a clean/toxic softmax."""

    vocabulary: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


class _SubwordBags(NamedTuple):
    """Sparse mappings from a batch of texts to their distinct words, and from those words to hashed subwords."""

    text_of: np.ndarray
    word_of: np.ndarray
    times: np.ndarray
    subwords: np.ndarray
    subword_owners: np.ndarray
    sizes: np.ndarray


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, using a model trained without the 25% ``held_out`` split."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    )
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity_model(documents.filter(~F.col("held_out")), labels)
    return score_toxicity(documents, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 12_000,
    max_bytes: int = 48 << 20,
) -> ToxicityModel:
    """Fit a model on the full text of up to ``max_documents`` labelled documents, totalling at most ``max_bytes``.

    ``labels`` has ``doc_id`` and ``toxic`` columns. Sampling is stratified: each class gets half of both limits and is
    reweighted to its true proportion. Documents are sampled in id hash order, so partitioning has no effect.

    A document with multiple labels is toxic if any label is, and an id with multiple texts uses the one sorting first.
    Texts are deduplicated. Null ids and labels other than 0 and 1 are skipped, null text is treated as empty, and other
    columns are ignored. If either class has no examples, the model predicts the toxic class prior for every text.
    """
    spark = documents.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark))

    toxic = F.col("toxic")
    sample_key = F.xxhash64("doc_id")
    doc_labels = (
        labels.select("doc_id", toxic.cast("int"))
        .filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
        .join(documents.select("doc_id"), "doc_id", "left_semi")
        .checkpoint()
    )
    class_counts = dict(doc_labels.groupBy(toxic).count().collect())
    # Limit the ids so they can be broadcast, which avoids shuffling the corpus.
    clean_ids, toxic_ids = (
        doc_labels.filter(toxic == label).orderBy(sample_key).limit(max_documents // 2)
        for label in (0, 1)
    )
    candidates = (
        documents.select(
            "doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
        )
        .join(F.broadcast(clean_ids.union(toxic_ids)), "doc_id")
        .groupBy("doc_id", toxic)
        .agg(F.min("text").alias("text"))
        .select(toxic, sample_key.alias("draw"), "text")
        .checkpoint()
    )

    # Skip any text that exceeds the remaining byte budget for its class.
    selected_keys = []
    remaining_bytes = [max_bytes // 2] * 2
    distinct_texts = candidates.groupBy(
        toxic, F.octet_length("text").alias("size"), F.md5("text")
    ).agg(F.min("draw").alias("draw"))
    for row in sorted(distinct_texts.collect(), key=lambda row: row.draw):
        if row.size <= remaining_bytes[row.toxic]:
            remaining_bytes[row.toxic] -= row.size
            selected_keys.append(row.draw)
    selected_keys_df = spark.createDataFrame(
        pa.table({"draw": pa.array(selected_keys, pa.int64())})
    )
    sample = candidates.join(F.broadcast(selected_keys_df), "draw")
    sample = pa.concat_tables(
        sample.filter(toxic == label).toArrow() for label in (0, 1)
    ).sort_by("draw")
    toxic_prior = (class_counts.get(1, 0) + 0.1) / (sum(class_counts.values()) + 1)
    return train(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy(), toxic_prior
    )


def train(
    texts: pa.Array,
    labels: np.ndarray,
    toxic_prior: float,
    embedding_dim: int = 8,
    steps: int = 300,
    weight_decay: float = 0.002,
    min_odds: float = 4.0,
    max_subwords: int = 50_000,
) -> ToxicityModel:
    """Train the embeddings and softmax layer jointly, using full-batch Adam on the cross-entropy loss.

    A subword gets an embedding only if it is significantly more than ``min_odds`` times as frequent in one class as in
    the other. All other subwords count as zero vectors in the average, since embedding them would only overfit.
    """
    bias = np.log([1 - toxic_prior, toxic_prior])
    if len(np.unique(labels)) < 2:
        return ToxicityModel(
            np.empty(0, np.int64),
            np.empty((0, embedding_dim)),
            np.zeros((embedding_dim, 2)),
            bias,
        )
    vocabulary = _select_discriminative_subwords(texts, labels, min_odds, max_subwords)
    rows, columns, freqs = _compute_subword_frequencies(texts, vocabulary)

    rng = np.random.default_rng(0)
    embeddings = np.zeros((len(vocabulary), embedding_dim))
    weights = rng.normal(0, 1, (embedding_dim, 2))
    sample_weights = (
        np.array([1 - toxic_prior, toxic_prior]) * len(labels) / np.bincount(labels)
    )[labels, None]
    parameters = [embeddings, weights, bias]
    one_hot_labels = np.eye(2)[labels]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in parameters] for _ in range(2)
    )
    for step in range(1, steps + 1):
        # Averaging and the output layer are both linear, so apply the layer first, to far fewer vectors.
        logits = [
            np.bincount(rows, freqs * output[columns], len(labels))
            for output in (embeddings @ weights).T
        ]
        errors = (_softmax(np.array(logits).T + bias) - one_hot_labels) * sample_weights
        subword_grads = np.array(
            [
                np.bincount(columns, freqs * error[rows], len(vocabulary))
                for error in errors.T
            ]
        ).T
        gradients = [
            subword_grads @ weights.T + weight_decay * embeddings,
            embeddings.T @ subword_grads + weight_decay * weights,
            errors.sum(axis=0),
        ]
        for param, first_moment, second_moment, gradient in zip(
            parameters, first_moments, second_moments, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            learning_rate = (
                0.1
                * (1 - step / (steps + 1))
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-9)
    return ToxicityModel(vocabulary, embeddings, weights, bias)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, the probability that ``text`` is toxic, and ``predicted``, which is 1 if ``score >= threshold``.

    Texts are scored without truncation or a shuffle. Null texts, empty texts and texts with no words get the model's
    score for an empty bag. Duplicate rows get the same score, existing columns with these two names are overwritten,
    and empty input gives empty output.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf("double")
    def predict_toxicity(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary, embeddings, weights, bias = broadcast_model.value
        subword_logits = np.zeros((2, 1 << HASH_BITS), np.float32)
        subword_logits[:, vocabulary] = (embeddings @ weights).T
        for texts in (
            texts[chunk] for texts in batches for chunk in iter_bounded_slices(texts)
        ):
            bags = _build_subword_bags(texts)
            word_logits = (
                np.bincount(bags.subword_owners, logits[bags.subwords])
                for logits in subword_logits
            )
            sums = [
                np.bincount(bags.text_of, bags.times * logits[bags.word_of], len(texts))
                for logits in word_logits
            ]
            yield pa.array(_softmax((np.array(sums) / bags.sizes).T + bias)[:, 1])

    scored = documents.withColumn(
        "score", predict_toxicity(F.col("text").cast("string"))
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _build_subword_bags(texts: pa.Array) -> _SubwordBags:
    """Hash each distinct word and its character n-grams, which include the boundary markers ``<`` and ``>``."""
    words = split_words(normalize_text(texts), LETTERS_AND_DIGITS)
    encoded = pc.dictionary_encode(words.hashes())
    word_ids = encoded.indices.to_numpy()
    n_words = len(encoded.dictionary)
    word_positions = np.empty(n_words, np.int64)
    word_positions[word_ids] = np.arange(len(word_ids))

    # Extract each word with one extra byte on either side, then overwrite those bytes with the boundary markers.
    starts = words.starts[word_positions] - 1
    lengths = (words.ends - words.starts)[word_positions] + 2
    padded = np.frombuffer(words.data, np.uint8)[concatenated_ranges(starts, lengths)]
    ends = np.cumsum(lengths)
    padded[ends - lengths], padded[ends - 1] = ord("<"), ord(">")
    chars = np.frombuffer(
        padded.tobytes().decode(errors="replace").encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    char_word_ids = np.cumsum(chars == ord("<")) - 1

    hashes = [encoded.dictionary.to_numpy()]
    subword_word_ids = [np.arange(n_words)]
    ngram_hashes = chars
    for width in range(2, NGRAM_CHARS.stop):
        ngram_hashes = (
            ngram_hashes[:-1] * np.uint64(KARP_RABIN_BASE) + chars[width - 1 :]
        )
        if width in NGRAM_CHARS:
            within_word = np.flatnonzero(
                char_word_ids[: len(ngram_hashes)] == char_word_ids[width - 1 :]
            )
            hashes.append(ngram_hashes[within_word])
            subword_word_ids.append(char_word_ids[within_word])
    subwords = (mix64(np.concatenate(hashes)) >> np.uint64(64 - HASH_BITS)).view(
        np.int64
    )
    subword_word_ids = np.concatenate(subword_word_ids)

    text_word_keys, word_counts = np.unique(
        words.owners() << 32 | word_ids, return_counts=True
    )
    text_ids = text_word_keys >> 32
    word_ids = text_word_keys & 0xFFFFFFFF
    sizes = (
        np.bincount(
            text_ids, word_counts * np.bincount(subword_word_ids)[word_ids], len(texts)
        )
        + BLANK_SUBWORDS
    )
    return _SubwordBags(
        text_ids, word_ids, word_counts, subwords, subword_word_ids, sizes
    )


def _select_discriminative_subwords(
    texts: pa.Array, labels: np.ndarray, min_odds: float, max_subwords: int
) -> np.ndarray:
    """Select the subwords whose frequency ratio between classes most significantly exceeds ``min_odds``, by z-score."""
    counts = np.zeros((2, 1 << HASH_BITS), np.float32)
    for label in (0, 1):
        examples = texts.filter(labels == label)
        for bags in (
            _build_subword_bags(examples[chunk])
            for chunk in iter_bounded_slices(examples)
        ):
            counts[label] += np.bincount(
                bags.subwords,
                np.bincount(bags.word_of)[bags.subword_owners],
                1 << HASH_BITS,
            )
    candidates = np.flatnonzero(counts.sum(axis=0) > 1)
    observed = counts[:, candidates]
    class_totals = counts.sum(axis=1, keepdims=True, dtype=np.float64) + 1
    expected_prob = (
        min_odds * class_totals / (min_odds * class_totals + class_totals[::-1])
    )
    n_obs = observed.sum(axis=0)
    z_scores = (
        (observed - n_obs * expected_prob)
        / np.sqrt(n_obs * expected_prob * (1 - expected_prob))
    ).max(axis=0)
    top_indices = np.argsort(-z_scores, kind="stable")[:max_subwords]
    return np.sort(candidates[top_indices[z_scores[top_indices] >= MIN_SURPRISE]])


def _compute_subword_frequencies(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each vocabulary subword's relative frequency per text, as a sparse COO matrix (rows, columns, values)."""
    vocab_index = np.full(1 << HASH_BITS, -1, np.int32)
    entries = []
    vocab_index[vocabulary] = np.arange(len(vocabulary))
    for chunk in iter_bounded_slices(texts):
        bags = _build_subword_bags(texts[chunk])
        in_vocab = np.flatnonzero(vocab_index[bags.subwords] >= 0)
        in_vocab = in_vocab[np.argsort(bags.subword_owners[in_vocab], kind="stable")]
        starts, ends = (
            np.searchsorted(bags.subword_owners[in_vocab], bags.word_of, side)
            for side in ("left", "right")
        )
        columns = vocab_index[
            bags.subwords[in_vocab[concatenated_ranges(starts, ends - starts)]]
        ]
        freqs = bags.times / bags.sizes[bags.text_of]
        entries.append(
            (
                np.repeat(bags.text_of + chunk.start, ends - starts),
                columns,
                np.repeat(freqs, ends - starts),
            )
        )
    return tuple(map(np.concatenate, zip(*entries)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)
