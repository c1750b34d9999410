import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerstar.llm.words import (
    LETTERS_AND_DIGITS,
    iter_bounded_slices,
    normalize_text,
    rolling_hashes,
    split_words,
)

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x1c\xa0ab\0é字", max_size=80), max_size=6
)


def decode_words(words):
    all_words = [words.data[start:end] for start, end in zip(words.starts, words.ends)]
    return [all_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_splits_on_ascii_whitespace_and_hashes_match_iff_words_are_equal(texts):
    words = split_words(pa.array(texts, pa.string()))
    assert decode_words(words) == [(text or "").encode().split() for text in texts]
    all_words = sum(decode_words(words), [])
    assert (
        len(set(all_words))
        == len(set(words.hashes()))
        == len(set(zip(all_words, words.hashes())))
    )


def test_long_word_hash_includes_last_byte():
    texts = [f"{'x' * length}{suffix}" for length in range(70) for suffix in "ab"]
    assert len(set(split_words(pa.array(texts)).hashes())) == len(texts)


def test_normalization_ignores_case_and_punctuation():
    words = split_words(
        normalize_text(pa.array(["“Élan”—VITAL,\xa042!"])), LETTERS_AND_DIGITS
    )
    assert decode_words(words) == [["élan".encode(), b"vital", b"42"]]


def test_rolling_hash_depends_on_window_contents_not_position():
    hashes = rolling_hashes(np.array([1, 2, 3, 9, 1, 2, 3, 2, 1], np.uint64), 3)
    assert hashes[0] == hashes[4] and len(set(hashes)) == 6
    assert len(rolling_hashes(np.array([1, 2], np.uint64), 3)) == 0


def test_slices_cover_every_text_once():
    texts = pa.array(["a" * 30, None, "", "b" * 5, "c" * 100, "d"])
    slices = list(iter_bounded_slices(texts, 20))
    assert (
        len(slices) > 1
        and pa.concat_arrays([texts[row_slice] for row_slice in slices]) == texts
    )
    assert not list(iter_bounded_slices(texts[:0]))
