import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerstar.llm.packing import (
    _encode_word_by_word,
    assemble_sequences,
    minimum_slack_bins,
    pack_pieces,
    packed_document_pieces,
    tokenize_into_pieces,
)

# Synthetic texts covering tokenizer edge cases.
EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " \t\n",
        "It's 2024!! We'LL see...'s",
        "a\0b \0 c",
        "x<|endoftext|>y <|ENDOFTEXT|>",
        "ΟΔΟΣ İi ǅ ẞ",
    ),
    *(
        "é ́e",
        "a\xa0b c\x0bd\x1ce\x85f",
        "字字 🙂🙂",
        "z" * 3000,
        "Word. word, WORD., .word 3. ,. 'd.",
    ),
]


@settings(deadline=None)
@given(st.lists(st.integers(1, 40), max_size=30))
def test_each_bin_contains_longest_remaining_piece_and_minimizes_slack(lengths):
    remaining = Counter(lengths)
    for packed_bin in minimum_slack_bins(Counter(lengths), 40):
        longest, *others = sorted(remaining.elements(), reverse=True)
        subset_sums = {longest}
        for length in others:
            subset_sums |= {
                total + length for total in subset_sums if total + length <= 40
            }
        assert (
            packed_bin[0] == longest
            and sum(packed_bin) == max(subset_sums)
            and Counter(packed_bin) <= remaining
        )
        remaining -= Counter(packed_bin)
    assert not remaining


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 8"):
        list(minimum_slack_bins(Counter([9]), 8))


def test_sample_pieces_cover_each_token_once_with_little_padding(
    spark, sample_dir, sample_texts, tokenizer_path
):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        list(sample_texts.values()), add_special_tokens=False
    )
    token_ids = {
        doc_id: np.array([*encoding.ids, 2], "<u4")
        for doc_id, encoding in zip(sample_texts, encodings)
    }
    pieces = packed_document_pieces(spark, sample_dir).collect()

    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(tokens) for doc_id, tokens in token_ids.items()}
    assert (
        max(sequence_lengths.values()) <= 4096
        and len(sequence_lengths) <= 1.01 * sum(doc_lengths.values()) / 4096 + 1
    )


@pytest.mark.parametrize(
    ("file_name", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_token_ids_match_tokenizer_on_edge_case_texts(
    make_documents, tokenizer_path, file_name, word_by_word
):
    path = str(Path(tokenizer_path).with_name(file_name))
    pieces_df = tokenize_into_pieces(
        make_documents(enumerate(EDGE_CASE_TEXTS)), path, 7, word_by_word=word_by_word
    )
    actual = defaultdict(list)
    tokenizer = Tokenizer.from_file(path)
    for piece in pieces_df.collect():
        actual[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    for doc_id, text in enumerate(EDGE_CASE_TEXTS):
        assert actual[doc_id] == [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            2,
        ]


def test_word_by_word_encoding_matches_tokenizer_on_random_latin_text(tokenizer_path):
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    fragments = [
        *map(chr, range(0x180)),
        *"theTHEéÉß.,!$  " * 40,
        "'s",
        "'LL",
        "\u0301",
        "<|endoftext|>",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(20_000)
    ]
    [actual] = _encode_word_by_word(tokenizer, [pa.array(texts)])
    assert actual.to_pylist() == [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]


def test_word_by_word_encoding_rejects_whitespace_preserving_tokenizer(
    make_documents, tokenizer_path
):
    path = str(Path(tokenizer_path).with_name("byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="word by word"):
        tokenize_into_pieces(make_documents([]), path, word_by_word=True)


def test_packs_duplicate_and_null_id_rows_regardless_of_partitioning(
    make_documents, tokenizer_path
):
    rows = [
        *((doc_id, "cat " * (doc_id % 45)) for doc_id in range(300)),
        *[(7, "dog")] * 5,
        (None, "dog"),
    ]
    pieces_df = tokenize_into_pieces(
        make_documents(rows), tokenizer_path, capacity=32, word_by_word=True
    )
    packed = pack_pieces(pieces_df, capacity=32, shard_pieces=100).collect()
    assert sum(piece.length for piece in packed) == sum(
        len(text.split()) + 1 for _, text in rows
    )
    assert len({(piece.sequence_id, piece.offset) for piece in packed}) == len(packed)
    assert Counter(packed) == Counter(
        pack_pieces(pieces_df.repartition(5), capacity=32, shard_pieces=100).collect()
    )
    assert pack_pieces(
        tokenize_into_pieces(make_documents([]), tokenizer_path)
    ).isEmpty()


def test_identical_pieces_are_distributed_across_all_shards(spark):
    pieces_df = spark.range(1000).select(
        F.lit(None).cast("long").alias("doc_id"), F.lit(1).alias("length")
    )
    sequence_lengths = Counter(
        piece.sequence_id
        for piece in pack_pieces(pieces_df, shard_pieces=100).collect()
    )
    assert (
        len(sequence_lengths) == 10
        and sequence_lengths.total() == 1000
        and max(sequence_lengths.values()) < 150
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark):
    pieces = [(0, 2, [7, 8]), (0, 0, [5, 6]), (1, 0, [1, 2, 3])]
    packed_df = spark.createDataFrame(
        [
            (sequence_id, offset, 1, 0, len(ids), np.array(ids, "<u4").tobytes())
            for sequence_id, offset, ids in pieces
        ],
        "sequence_id long, offset long, doc_id long, start long, length long, ids binary",
    )
    rows = (
        assemble_sequences(packed_df, capacity=8, pad_id=9)
        .orderBy("sequence_id")
        .collect()
    )
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in rows] == [
        [5, 6, 7, 8],
        [1, 2, 3, 9, 9, 9, 9, 9],
    ]
