"""Reference language and quality models that score a single text word by word using native Python numbers."""

import math
from collections import Counter
from itertools import pairwise
from unicodedata import category

import numpy as np
import xxhash

from ledgerstar.llm.quality import STEM_BYTES, STEM_LEVELS, STYLE_BYTES

MASK = (1 << 64) - 1


def number(data):
    return int.from_bytes(data, "little")


def mix_hash(value):
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 & MASK
    value = (value ^ value >> 27) * 0x94D049BB133111EB & MASK
    return value ^ value >> 31


def word_hash(word):
    if len(word) > 32:
        return xxhash.xxh3_64_intdigest(word)
    value = mix_hash(mix_hash(number(word[:8])) + len(word) & MASK)
    for start in range(8, len(word), 8):
        value = mix_hash(value ^ number(word[start : start + 8]))
    return value


def tokenize_words(text):
    normalized_chars = (
        c if c.isalpha() or not c.isascii() and category(c)[0] in "MN" else " "
        for c in text.lower()
    )
    return "".join(normalized_chars).encode().split()


def compute_language_shares(text, model):
    """Return the expected fraction of words in each language, using the forward-backward algorithm in log space."""
    lexicon = {entry: index for index, entry in enumerate(model.lexicon.tolist())}
    scores = []
    for word in tokenize_words(text):
        ngrams = [
            (0, word[start : start + 3]) for start in range(max(1, len(word) - 2))
        ]
        ngrams += enumerate([word[:2], word[-2:], word[:4], word[-4:]], start=1)
        features = [
            ((number(ngram) | kind << 32) * 0x9E3779B97F4A7C15 & MASK) >> 48
            for kind, ngram in ngrams
        ]
        features.append((1 << 16) + lexicon.get(word_hash(word), len(lexicon)))
        scores.append(model.weights[:, features].sum(axis=1, dtype=float))

    forward = [scores[0]]
    backward = [np.zeros(len(model.languages))]
    for score in scores[1:]:
        forward.append(
            np.logaddexp.reduce(forward[-1][:, None] + model.transitions, axis=0)
            + score
        )
    for score in scores[:0:-1]:
        backward.append(
            np.logaddexp.reduce(model.transitions + score + backward[-1], axis=1)
        )
    marginals = np.exp(
        np.add(forward, backward[::-1]) - np.logaddexp.reduce(forward[-1])
    )
    return dict(zip(model.languages, marginals.mean(axis=0)))


def grade_probabilities(text, model):
    """Return the probability of each quality grade, computed from the text's set of hashed features."""
    words = tokenize_words(text)
    text_bytes = text.encode()
    hashes = list(map(word_hash, words))
    n_words = max(len(words), 1)
    features = set(hashes)
    for size in STEM_BYTES:
        for stem, count in Counter(
            mix_hash(number(word[:size])) >> 44 for word in words if len(word) >= size
        ).items():
            thresholds_met = [
                count >= max(min_count, min_share * n_words)
                for min_count, min_share in STEM_LEVELS
            ]
            features |= {
                mix_hash(stem * len(thresholds_met) + level)
                for level in range(sum(thresholds_met))
            }

    bigrams = {(3 * second + first & MASK) >> 44 for first, second in pairwise(hashes)}
    metrics = [
        math.log2(n_words) / 8,
        sum(map(len, words)) / n_words / 16,
        1 - (len(bigrams) + 1) / n_words,
    ]
    metrics += [
        math.sqrt(
            sum(byte in byte_class for byte in text_bytes) / max(len(text_bytes), 1)
        )
        for byte_class in STYLE_BYTES
    ]
    for index, metric in enumerate(metrics):
        features |= {
            mix_hash(MASK - 16 * index - level)
            for level in range(16)
            if 16 * metric >= level
        }

    score = sum(
        float(model.weights[feature])
        for feature in {feature >> 44 for feature in features}
    )
    tail_probs = [
        1,
        *(1 / (1 + math.exp(threshold - score)) for threshold in model.thresholds),
        0,
    ]
    return [prob - next_prob for prob, next_prob in pairwise(tail_probs)]
