import hashlib
import os
import random
import re
from bisect import bisect_right
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerstar.llm.alignment import (
    BYTE_BPE_FILE,
    PIECE_MODEL_FILE,
    align_end_offsets,
    align_tokens,
    count_pairs,
    document_alignments,
    explode_linked_pairs,
    score_links,
)

EDGE_CASE_TEXTS = [
    *(
        None,
        "",
        " ",
        "  ",
        "a ",
        " a",
        "a  b \n c\t d \r\n",
        "same",
        "same",
        "it 's 's'll",
        "a  b 　 c  ",
    ),
    *(
        "<|endoftext|> <s> </s> <unk> <0x41>",
        "a ▁ is not spelled back",
        "\0 \x85 x",
        "漢字 😀 déjà à x",
        "x" * 5000,
    ),
]


@pytest.fixture(scope="module")
def paths():
    return [
        f"{os.environ['TOKENIZER_DIR']}/{name}"
        for name in (BYTE_BPE_FILE, PIECE_MODEL_FILE)
    ]


def reference_alignment(ends_a, ends_b):
    """Return the token indices of each alignment group and all token pairs whose byte ranges overlap."""
    common_ends = sorted(set(ends_a) & set(ends_b))
    groups = [
        [
            range(bisect_right(ends, start), bisect_right(ends, end))
            for ends in (ends_a, ends_b)
        ]
        for start, end in zip([0, *common_ends], common_ends)
    ]
    starts_a, starts_b = [0, *ends_a], [0, *ends_b]
    pairs = (
        (a, b) for indices_a, indices_b in groups for a in indices_a for b in indices_b
    )
    return groups, [
        (a, b) for a, b in pairs if starts_a[a] < ends_b[b] and starts_b[b] < ends_a[a]
    ]


@pytest.fixture(scope="module")
def plain_rows(paths):
    """Return a reference implementation that aligns each full text and computes its counts, scores and groups."""
    tokenizer = Tokenizer.from_file(paths[0])
    processor = SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True

    def align(text):
        encoded = tokenizer.encode(f" {text}", add_special_tokens=False)
        ids_b = processor.encode(text or "")
        pieces = [processor.id_to_piece(token_id) for token_id in ids_b]
        piece_bytes = [
            (
                bytes([int(piece[3:5], 16)])
                if re.fullmatch("<0x..>", piece)
                else piece.replace("▁", " ").encode()
            )
            for piece in pieces
        ]
        if not text or b"".join(piece_bytes) != f" {text}".encode():
            return [0, 0, 0, 0], "", []
        # Tokens in a byte-level vocabulary have one character per byte.
        ends_a = list(accumulate(map(len, encoded.tokens)))
        ends_b = list(accumulate(map(len, piece_bytes)))
        (groups, links), ids = reference_alignment(ends_a, ends_b), (encoded.ids, ids_b)
        serialized_groups = (
            "|".join(
                ",".join(str(token_ids[i]) for i in indices)
                for token_ids, indices in zip(ids, group)
            )
            for group in groups
        )
        counts = [len(ends_a), len(ends_b), len(groups), len(links)]
        return (
            counts,
            ";".join(serialized_groups),
            [(ids[0][a], ids[1][b]) for a, b in links],
        )

    def build_expected_rows(texts):
        alignments = [(doc_id, *align(text)) for doc_id, text in texts]
        doc_freq = Counter(pair for *_, links in alignments for pair in set(links))
        max_doc_freq = Counter()
        for (a, _), count in doc_freq.items():
            max_doc_freq[a] = max(max_doc_freq[a], count)
        return [
            (
                doc_id,
                *counts,
                sum(doc_freq[a, b] == max_doc_freq[a] for a, b in links),
                sum(map(doc_freq.get, links)),
                text,
            )
            for doc_id, counts, text, links in alignments
        ]

    return build_expected_rows


@settings(deadline=None)
@given(st.sets(st.integers(1, 30)), st.sets(st.integers(1, 30)))
def test_groups_and_links_match_reference(boundaries_a, boundaries_b):
    ends_a = sorted(boundaries_a | {31})
    ends_b = sorted(boundaries_b | {31})
    actual, (groups, links) = align_end_offsets(
        np.array(ends_a), np.array(ends_b)
    ), reference_alignment(ends_a, ends_b)
    assert list(zip(actual.group_ends_a, actual.group_ends_b)) == [
        (a[-1] + 1, b[-1] + 1) for a, b in groups
    ]
    assert list(zip(actual.links_a, actual.links_b)) == links


@pytest.mark.parametrize(
    ("word_by_word", "broadcast_pairs"), [(True, 10**6), (True, 25), (False, 0)]
)
def test_edge_case_and_random_texts_match_reference(
    make_documents, paths, plain_rows, word_by_word, broadcast_pairs
):
    rng = random.Random(0)
    fragments = [*"  \n\t\r'.,1é  \u0085😀漢", " ", "the", "ing", "'s", " x", " "]
    texts = [*enumerate(EDGE_CASE_TEXTS), (7, "same"), (None, "no id")]
    texts += [
        (100 + i, "".join(rng.choices(fragments, k=rng.randrange(25))))
        for i in range(1500)
    ]
    scored_df = score_links(
        align_tokens(make_documents(texts), *paths, word_by_word), broadcast_pairs
    )
    columns = [
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups",
    ]
    assert Counter(map(tuple, scored_df.select(*columns).collect())) == Counter(
        plain_rows(texts)
    )


def test_sample_documents_match_reference(spark, sample_dir, sample_texts, plain_rows):
    texts = sample_texts.items()
    expected = [
        (*row, hashlib.sha256(text.encode()).hexdigest() if text else "")
        for *row, text in plain_rows(texts)
    ]
    assert sorted(
        map(tuple, document_alignments(spark, sample_dir).collect())
    ) == sorted(expected)


def test_counts_pairs_once_per_document_and_fully_aligns_long_text(
    make_documents, paths
):
    aligned_df = align_tokens(
        make_documents([(1, "the " * 400_000 + "end"), (2, "the")]),
        *paths,
        word_by_word=True,
    )
    assert sorted(
        explode_linked_pairs(aligned_df).select("doc_id", "times").collect()
    ) == [(1, 1), (1, 400_000), (2, 1)]
    assert sorted(count_pairs(aligned_df).select("documents", "is_best").collect()) == [
        (1, True),
        (2, True),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_tokens_has_zero_scores(make_documents, paths, rows):
    scored_df = score_links(
        align_tokens(make_documents(rows), *paths, word_by_word=True)
    )
    assert sorted(scored_df.collect()) == [
        (doc_id, 0, 0, 0, 0, "", 0, 0) for doc_id, _ in rows
    ]
