"""Vectorized tokenization and word hashing for batches of texts within a task, without a Python object per word."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Three tokenization rules, each a lookup table of the UTF-8 bytes allowed in a word.
NOT_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
LETTERS = np.array([byte > 127 or bytes([byte]).isalpha() for byte in range(256)])
LETTERS_AND_DIGITS = np.array(
    [byte > 127 or bytes([byte]).isalnum() for byte in range(256)]
)

# LOW_BYTE_MASKS[n] selects the first n bytes of a little-endian 64-bit integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
KARP_RABIN_BASE = 0x9E3779B97F4A7C15
LONG_WORD_BYTES = 32


class Words(NamedTuple):
    """The words in a batch of texts, in order. Text ``i`` spans the word indices ``bounds[i]:bounds[i + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def bytes_at(self, offsets: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each offset of ``data`` as a little-endian uint64."""
        windows = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        return windows[offsets] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(
            mix64(self.bytes_at(self.starts, lengths)) + lengths.astype(np.uint64)
        )
        for offset in range(8, LONG_WORD_BYTES, 8):
            active_indices = np.flatnonzero(lengths > offset)
            next_bytes = self.bytes_at(
                self.starts[active_indices] + offset, lengths[active_indices] - offset
            )
            hashes[active_indices] = mix64(hashes[active_indices] ^ next_bytes)
        for index in np.flatnonzero(lengths > LONG_WORD_BYTES):
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> Words:
    """Tokenize each text into maximal runs of ``word_bytes``. Null texts produce no words."""
    encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
    data = b" ".join([b"", *encoded, b" " * 8])
    in_word = np.frombuffer(data.translate(word_bytes.tobytes()), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    text_offsets = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def normalize_text(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace non-ASCII punctuation with spaces, as byte lookups cannot tell it from letters."""
    return pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " "
    )


def iter_bounded_slices(
    texts: pa.Array, target_bytes: int = 2 << 20
) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``target_bytes`` each, to bound the size of per-word arrays."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    chunk_ids = (np.cumsum(sizes) - sizes) // target_bytes
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    ):
        yield slice(start, end)


def release_memory() -> None:
    """Release unused memory to the OS. Reused workers would otherwise retain their peak usage in later tasks."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the Karp-Rabin hash, modulo 2**64, of each sliding window of ``window_size`` word hashes."""
    n_windows = len(hashes) - window_size + 1
    if n_windows <= 0:
        return np.empty(0, np.uint64)
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(
        hashes * np.cumprod(np.full(len(hashes), KARP_RABIN_BASE, np.uint64)),
        out=prefix_sums[1:],
    )
    inverse_powers = np.cumprod(
        np.full(n_windows, pow(KARP_RABIN_BASE, -1, 1 << 64), np.uint64)
    )
    return (prefix_sums[window_size:] - prefix_sums[:n_windows]) * inverse_powers


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concatenated_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
