"""Word-level language identification with a linear-chain conditional random field (CRF).

Emission scores come from each word's prefixes, suffixes, character n-grams and lexicon entry; learned transition
scores encourage neighbouring words to share a language. Forward-backward computes per-word marginals, which determine
the language spans of a code-switched text and the document-level language.

Corpora label documents, not words, so the model trains on synthetic sequences spliced from short runs of words in
labelled documents, where the language of every word is known.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.llm.words import (
    LETTERS,
    Words,
    iter_bounded_slices,
    concatenated_ranges,
    normalize_text,
    split_words,
)

UNDETERMINED = "und"
HASH_BITS = 16
LEXICON_WORDS = 50_000
# Affix and n-gram lengths are in UTF-8 bytes, so all scripts are handled the same way.
AFFIX_LENGTHS = (2, 4)
NGRAM_LENGTH = 3

SEQUENCES_PER_STEP = 128
SEQUENCE_WORDS = 32
MEAN_RUN_WORDS = 16
LANE_WORDS = 128

PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: long, length: long, lang: string>>"


class LanguageModel(NamedTuple):
    """CRF parameters for language identification.

    ``weights`` has one row per language. Its columns are the hashed features, then one per word in the sorted
    ``lexicon``, then one for out-of-vocabulary words.
    """

    languages: list[str]
    lexicon: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model and predict every document's language. The 20% marked ``held_out`` are excluded from training."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    )
    model = fit_language_model(documents.filter(~F.col("held_out")))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "spans"
    )


def fit_language_model(
    documents: DataFrame,
    max_passages: int = 4000,
    passage_chars: int = 600,
    epochs: int = 2,
) -> LanguageModel:
    """Fit the CRF on a bounded sample of ``text`` and ``lang``, maximising the conditional likelihood with AdaGrad.

    The sample has at most ``max_passages`` passages of ``passage_chars`` characters, taken at pseudo-random offsets.
    It is stratified by language, with equal quotas and at least one passage each. Sampling is independent of
    partitioning, and duplicate texts count once. Rows with a null language or no letters are ignored; if no rows
    remain, the model has no languages.

    Raises ``ValueError`` if there are more than ``max_passages`` languages. The weights take up to 0.5 MB per language,
    and training holds several arrays of that size on the driver.
    """
    text = F.col("text").cast("string")
    sample_key = F.pmod(F.xxhash64("doc_id", text), F.lit(1 << 40)) / (1 << 40)
    labelled = documents.filter(
        F.col("lang").isNotNull() & text.rlike(r"\p{L}")
    ).select(F.col("lang").cast("string"), text.alias("text"), sample_key.alias("draw"))
    language_stats = labelled.groupBy("lang").agg(
        F.count("*").alias("rows"), F.min("draw").alias("lowest_draw")
    )
    counts = language_stats.orderBy("lang").take(max_passages + 1)
    if len(counts) > max_passages:
        raise ValueError(
            f"more than {max_passages} languages, and each needs a passage: raise max_passages"
        )
    if not counts:
        return LanguageModel(
            [], np.empty(0, np.uint64), np.empty((0, 0)), np.empty((0, 0))
        )

    languages = [row.lang for row in counts]
    quota = max_passages // len(counts)
    # Floor each sampling rate at the language's minimum draw so that at least one passage is always sampled.
    rates = F.map_from_arrays(
        F.lit(languages),
        F.lit([max(2 * quota / row.rows, row.lowest_draw) for row in counts]),
    )
    offset = F.pmod(
        F.hash("text"), F.greatest(F.length("text") - passage_chars, F.lit(1))
    )
    passage = F.substring("text", offset + 1, passage_chars)
    fallback_passage = F.substring(
        "text",
        F.char_length(F.regexp_extract("text", r"^\P{L}*", 0)) + 1,
        passage_chars,
    )
    sample = (
        labelled.filter(F.col("draw") <= F.try_element_at(rates, "lang"))
        .select(
            "lang",
            F.when(passage.rlike(r"\p{L}"), passage)
            .otherwise(fallback_passage)
            .alias("passage"),
        )
        .distinct()
        .withColumn(
            "rank",
            F.row_number().over(
                Window.partitionBy("lang").orderBy(F.xxhash64("passage"))
            ),
        )
        .filter(F.col("rank") <= quota)
        .toArrow()
        .sort_by([("rank", "ascending"), ("lang", "ascending")])
    )

    words = split_words(normalize_text(sample["passage"].combine_chunks()), LETTERS)
    labels = pc.index_in(sample["lang"], pa.array(languages)).to_numpy()[words.owners()]
    vocabulary, frequency = np.unique(words.hashes(), return_counts=True)
    top_indices = np.argsort(-frequency, kind="stable")[
        : min(LEXICON_WORDS, np.count_nonzero(frequency > 2))
    ]
    model = LanguageModel(
        languages,
        np.sort(vocabulary[top_indices]),
        np.zeros((len(languages), (1 << HASH_BITS) + len(top_indices) + 1), np.float32),
        np.zeros((len(languages), len(languages)), np.float32),
    )

    rng = np.random.default_rng(0)
    words_per_step = SEQUENCES_PER_STEP * SEQUENCE_WORDS
    is_start = np.arange(words_per_step) % SEQUENCE_WORDS == 0
    weight_grad_sq_sum = np.ones_like(model.weights)
    transition_grad_sq_sum = np.ones_like(model.transitions)
    for _ in range(
        max(50, epochs * len(labels) // words_per_step) if len(labels) else 0
    ):
        splice_points = np.flatnonzero(
            is_start | (rng.random(words_per_step) < 1 / MEAN_RUN_WORDS)
        )
        run_starts = rng.integers(len(labels), size=len(splice_points))
        batch_indices = concatenated_ranges(
            run_starts, np.diff(splice_points, append=words_per_step)
        ) % len(labels)
        batch_words = words._replace(
            starts=words.starts[batch_indices], ends=words.ends[batch_indices]
        )
        word_indices, features = _extract_features(batch_words, model.lexicon)
        scores = np.array(
            [np.bincount(word_indices, row[features]) for row in model.weights]
        )
        marginals, expected_transitions = forward_backward(
            scores, model.transitions, is_start
        )

        one_hot = np.eye(len(languages), dtype=np.float32)[:, labels[batch_indices]]
        observed_transitions = (one_hot[:, :-1] * ~is_start[1:]) @ one_hot[:, 1:].T
        weight_grad = [
            np.bincount(features, row[word_indices], model.weights.shape[1])
            for row in one_hot - marginals
        ]
        for params, grad_sq_sum, grad, learning_rate in (
            (model.weights, weight_grad_sq_sum, np.array(weight_grad, np.float32), 0.3),
            (
                model.transitions,
                transition_grad_sq_sum,
                observed_transitions - expected_transitions,
                1.0,
            ),
        ):
            grad_sq_sum += grad**2
            params += learning_rate * grad / np.sqrt(grad_sq_sum)
    return model


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word (run of letters) in the full ``text``, in one pass without a shuffle.

    Adds ``lang_pred``, the language with the largest expected fraction of words (ties broken by name); ``score``,
    that fraction; and ``spans``, the runs of words with the same most probable language, as start word index, length
    and language. Input columns with these names are overwritten; all other columns and all rows, including
    duplicates, are preserved. If the text is null or has no letters, or the model has no languages, the result is
    ``und`` with score zero and no spans.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(model))

    @F.arrow_udf(PREDICTION_SCHEMA)
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        task_model = LanguageModel(*broadcast_model.value)
        max_slice_bytes = (8 << 20) // max(4, len(task_model.languages))
        for texts in batches:
            for batch_slice in iter_bounded_slices(texts, max_slice_bytes):
                yield _predict(texts[batch_slice], task_model)

    prediction = predict(F.col("text").cast("string"))
    return documents.withColumns(
        {name: prediction[name] for name in ("lang_pred", "score", "spans")}
    )


def _predict(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    has_letter = (
        pc.match_substring_regex(texts, r"\p{L}").fill_null(False).to_numpy(False)
    )
    valid_indices = pa.array(
        np.arange(len(texts)), mask=~has_letter | (not model.languages)
    )
    words = split_words(normalize_text(texts.take(valid_indices)), LETTERS)
    doc_indices = words.owners()
    n_words = np.diff(words.bounds)
    is_start = np.diff(doc_indices, prepend=-1) != 0

    # Append an "undetermined" label, which is predicted only for texts with no scored words.
    names = pa.array([*model.languages, UNDETERMINED])
    language_fractions = np.zeros((len(names), len(texts)))
    labels = np.empty(0, np.int64)
    if len(doc_indices):
        encoded = pc.dictionary_encode(words.hashes())
        vocab_ids = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[vocab_ids] = np.arange(len(vocab_ids))
        unique_words = words._replace(
            starts=words.starts[unique_indices], ends=words.ends[unique_indices]
        )
        word_indices, features = _extract_features(unique_words, model.lexicon)
        scores = np.array(
            [np.bincount(word_indices, row[features]) for row in model.weights]
        )
        marginals, _ = forward_backward(
            scores.take(vocab_ids, axis=1), model.transitions, is_start
        )
        labels = marginals.argmax(axis=0)
        expected_counts = np.add.reduceat(marginals, np.flatnonzero(is_start), axis=1)
        # Round away numerical noise that depends on the text's position in the batch.
        language_fractions[:-1, n_words > 0] = np.round(
            expected_counts / expected_counts.sum(axis=0), 6
        )

    starts = np.flatnonzero(is_start | (np.diff(labels, prepend=-1) != 0))
    spans = pa.StructArray.from_arrays(
        [
            starts - words.bounds[doc_indices[starts]],
            np.diff(starts, append=len(labels)),
            names.take(labels[starts]),
        ],
        ["start", "length", "lang"],
    )
    return pa.StructArray.from_arrays(
        [
            names.take(
                np.where(n_words > 0, language_fractions.argmax(axis=0), len(names) - 1)
            ),
            language_fractions.max(axis=0),
            pa.ListArray.from_arrays(
                np.searchsorted(starts, words.bounds).astype(np.int32), spans
            ),
        ],
        ["lang_pred", "score", "spans"],
    )


def _extract_features(
    words: Words, lexicon: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sparse features of all words as parallel arrays of word indices and weight column indices."""
    lengths = words.ends - words.starts
    word_indices = np.arange(len(words.starts))
    n_ngrams = lengths + 1 - np.minimum(lengths, NGRAM_LENGTH)
    feature_word_indices = [np.repeat(word_indices, n_ngrams)]
    ngram_lengths = np.minimum(lengths, NGRAM_LENGTH)[feature_word_indices[0]]
    substrings = [
        words.bytes_at(concatenated_ranges(words.starts, n_ngrams), ngram_lengths)
    ]
    for affix_length in AFFIX_LENGTHS:
        size = np.minimum(lengths, affix_length)
        substrings += [
            words.bytes_at(words.starts, size),
            words.bytes_at(words.ends - size, size),
        ]
        feature_word_indices += [word_indices, word_indices]

    tagged = np.concatenate(
        [
            packed | np.uint64(feature_type << 32)
            for feature_type, packed in enumerate(substrings)
        ]
    )
    hashed = (tagged * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - HASH_BITS)).view(
        np.int64
    )
    lexicon_indices = (
        pc.index_in(words.hashes(), pa.array(lexicon))
        .fill_null(len(lexicon))
        .to_numpy()
    )
    return np.concatenate([*feature_word_indices, word_indices]), np.append(
        hashed, (1 << HASH_BITS) + lexicon_indices
    )


def forward_backward(
    scores: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-word label marginals and the expected transition count for each pair of labels.

    ``scores`` has one row per label and one column per word of the concatenated sequences, and ``is_start`` marks
    the first word of each sequence. Scores are in log space.
    """
    potentials = np.exp(np.maximum(scores - scores.max(axis=0), -30))
    transition_potentials = np.exp(transitions - transitions.max(), dtype=np.float64)
    is_end = np.append(is_start[1:], True)
    forward = (
        _compute_forward_messages(potentials, transition_potentials.T, is_start)
        * potentials
    )
    backward = _compute_forward_messages(
        potentials[:, ::-1], transition_potentials, is_end[::-1]
    )[:, ::-1]
    marginals = forward * backward
    marginals /= marginals.sum(axis=0)

    prev_forward = forward[:, :-1]
    next_backward = (potentials * backward)[:, 1:]
    normalizers = (prev_forward * (transition_potentials @ next_backward)).sum(axis=0)
    return marginals, transition_potentials * (
        (prev_forward * (~is_start[1:] / normalizers)) @ next_backward.T
    )


def _compute_forward_messages(
    potentials: np.ndarray, transitions: np.ndarray, is_start: np.ndarray
) -> np.ndarray:
    """Compute the normalised forward message into each word.

    The recursion is sequential, so it is vectorised by splitting the chain into fixed-length chunks (lanes) processed
    in lockstep. Each lane starts from an initial estimate, and the pass repeats until every lane's input message
    matches the previous lane's output.
    """
    n_labels, n_words = potentials.shape
    n_lanes = -(-n_words // LANE_WORDS)
    padding = n_lanes * LANE_WORDS - n_words
    potentials = np.pad(potentials, ((0, 0), (0, padding)), constant_values=1).reshape(
        n_labels, n_lanes, LANE_WORDS
    )
    potentials = np.ascontiguousarray(potentials.transpose(2, 0, 1))
    is_start = np.ascontiguousarray(
        np.pad(is_start, (0, padding)).reshape(n_lanes, LANE_WORDS).T
    )

    messages = np.zeros((LANE_WORDS, n_labels, n_lanes))
    initial_messages = np.ones((n_labels, n_lanes))
    while True:
        message = initial_messages
        for step in range(LANE_WORDS):
            message = np.where(is_start[step], 1.0, message)
            if (
                step % 8 == 0
                and (np.abs(message - messages[step]) <= 1e-12 * message).all()
            ):
                return messages.transpose(1, 2, 0).reshape(n_labels, -1)[:, :n_words]
            messages[step] = message
            message = transitions @ (message * potentials[step])
            message /= message.sum(axis=0)
        initial_messages = np.roll(message, 1, axis=1)
