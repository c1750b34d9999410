"""Byte-level token alignment between two tokenizers, with corpus-wide co-occurrence counts of token ids.

Tokenizer A is a byte-level BPE and B is a SentencePiece model. The text is split at their shared token boundaries into
*groups*, which decode to the same bytes in both vocabularies. A *link* is a pair of tokens whose byte ranges overlap.
Groups are used to transfer labels or losses from one model's tokens to the other's, and the most frequent links of
each id define a mapping between the vocabularies.
"""

import os
import re
from collections.abc import Callable, Iterator
from itertools import batched, chain
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerstar.llm.words import iter_bounded_slices
from ledgerstar.operators.publishing import stored

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Words are deduplicated and aligned per VOCABULARY_BYTES of text; documents are reassembled in BATCH_BYTES chunks.
VOCABULARY_BYTES = 16 << 20
BATCH_BYTES = 1 << 20
WORDS_PER_CALL = 10_000
# Maximum number of most frequent pairs whose counts are broadcast, at 17 bytes each. The rest are resolved by a join.
MAX_BROADCAST_PAIRS = 2_000_000

# Dtypes of the packed ``pairs`` and ``times`` columns. A pair is one int64 with the A id in the upper 32 bits.
PAIR, TIMES = np.dtype("<i8"), np.dtype("<u4")
COUNT_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
ALIGNMENT_SCHEMA = ", ".join(
    [
        "doc_id long",
        *(f"{col_name} long" for col_name in COUNT_COLUMNS),
        "groups string",
        "pairs binary",
        "times binary",
    ]
)


class Alignment(NamedTuple):
    """The exclusive end index of each group and the token indices of each link, in order, for tokenizers A and B."""

    group_ends_a: np.ndarray
    group_ends_b: np.ndarray
    links_a: np.ndarray
    links_b: np.ndarray


class _Vocabulary(NamedTuple):
    """A tokenizer's batch encode function, which expects space-prefixed texts, and the bytes of each token id."""

    encode: Callable[[list[str]], list[list[int]]]
    spellings: pa.Array


def document_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's alignment counts, alignment digest and corpus-wide link frequency scores."""
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    model_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned_df = align_tokens(
        documents_df,
        f"{model_dir}/{BYTE_BPE_FILE}",
        f"{model_dir}/{PIECE_MODEL_FILE}",
        word_by_word=True,
    )
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    scored_df = score_links(
        aligned_df.withColumn("groups_sha256", digest).drop("groups")
    )
    return scored_df.select(
        "doc_id", *COUNT_COLUMNS, "n_best", "count_sum", "groups_sha256"
    )


def align_tokens(
    documents_df: DataFrame,
    byte_bpe_path: str,
    sentencepiece_path: str,
    word_by_word: bool = False,
) -> DataFrame:
    """Encode each full ``text``, prefixed with a space, with both tokenizers and align the two id sequences.

    Returns one row per input row: ``doc_id``; ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``groups``, formatted
    as ``a1,a2|b1;a3|b2,b3``; and the distinct linked ``pairs`` with their occurrence counts in ``times``, both packed
    as binary (unpack with ``explode_linked_pairs``). Special token strings are treated as plain text. A text that is
    null, empty or does not round-trip byte for byte through both tokenizers gets zero counts and empty values in the
    other columns. Duplicate rows and rows with a null id are aligned as usual, extra columns are ignored, and empty
    input produces empty output.

    ``word_by_word`` aligns each distinct word in a batch only once, which is several times faster. The result is the
    same provided no token in either vocabulary spans a word and the space that follows it.
    """
    model_bytes = [
        Path(path).read_bytes() for path in (byte_bpe_path, sentencepiece_path)
    ]
    broadcast_models = documents_df.sparkSession.sparkContext.broadcast(model_bytes)

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabularies = _load_byte_bpe_vocabulary(
            broadcast_models.value[0]
        ), _load_sentencepiece_vocabulary(broadcast_models.value[1])
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_bounded_slices(batch["text"], VOCABULARY_BYTES)
        ):
            chunks = [
                batch[row_slice]
                for row_slice in iter_bounded_slices(batch["text"], BATCH_BYTES)
            ]
            words, word_offsets = zip(
                *(_pretokenize(chunk["text"], word_by_word) for chunk in chunks)
            )
            dict_encoded = pa.concat_arrays(words).dictionary_encode()
            del words
            word_slices = iter_bounded_slices(dict_encoded.dictionary, BATCH_BYTES // 4)
            aligned = [
                _align_words(dict_encoded.dictionary[s], *vocabularies)
                for s in word_slices
                if len(dict_encoded.dictionary)
            ]
            aligned = pa.concat_batches(
                aligned or [_align_words(dict_encoded.dictionary, *vocabularies)]
            )
            start = 0
            for chunk, offsets in zip(chunks, word_offsets):
                columns = _merge_word_alignments(
                    aligned.take(dict_encoded.indices[start : start + offsets[-1]]),
                    offsets,
                )
                start += offsets[-1]
                yield pa.record_batch({"doc_id": chunk["doc_id"], **columns})

    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")
    )
    return texts_df.mapInArrow(align_batches, ALIGNMENT_SCHEMA)


def align_end_offsets(ends_a: np.ndarray, ends_b: np.ndarray) -> Alignment:
    """Compute the groups and links of two tokenizations of the same bytes from their token end offsets.

    A's end offsets are looked up in a hash table that maps B's end offsets to token indices. Shared boundaries split
    both sequences into groups. A group's first link pairs the first token of each side, and each boundary inside the
    group advances that side to its next token.
    """
    index_in_b = pc.index_in(pa.array(ends_a), pa.array(ends_b))
    is_shared = index_in_b.is_valid().to_numpy(zero_copy_only=False)
    group_ends_a = np.flatnonzero(is_shared) + 1
    group_ends_b = index_in_b.drop_null().to_numpy() + 1

    inner_ends_b = np.delete(ends_b, group_ends_b - 1)
    order = np.argsort(np.concatenate([ends_a, inner_ends_b]), kind="stable")
    advance_a = order < len(ends_a)
    advance_b = np.append(is_shared, np.ones(len(inner_ends_b), bool))[order]
    return Alignment(
        group_ends_a,
        group_ends_b,
        np.cumsum(advance_a) - advance_a,
        np.cumsum(advance_b) - advance_b,
    )


def explode_linked_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return one row per document and distinct pair of linked ids: ``doc_id``, ``a_id``, ``b_id`` and ``times``."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_bounded_slices(batch["pairs"])
        ):
            (pairs, row_indices), (link_counts, _) = _unpack_binary(
                batch["pairs"], PAIR
            ), _unpack_binary(batch["times"], TIMES)
            id_columns = {
                "doc_id": batch["doc_id"].take(row_indices),
                "a_id": pairs >> 32,
                "b_id": pairs & 0xFFFFFFFF,
            }
            yield pa.record_batch({**id_columns, "times": link_counts.astype(np.int64)})

    schema = "doc_id long, a_id long, b_id long, times long"
    return aligned_df.select("doc_id", "pairs", "times").mapInArrow(
        unpack_batches, schema
    )


def count_pairs(aligned_df: DataFrame) -> DataFrame:
    """Return the document frequency (``documents``) and ``is_best`` flag of each linked ``a_id``, ``b_id`` pair.

    ``is_best`` marks the pairs with the highest document frequency for their A id. Duplicate rows count separately.
    """

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = pc.value_counts(_unpack_binary(batch["pairs"], PAIR)[0])
            yield pa.record_batch(
                {"pair": counts.field("values"), "documents": counts.field("counts")}
            )

    counts_df = (
        aligned_df.select("pairs")
        .mapInArrow(count_per_batch, "pair long, documents long")
        .groupBy(
            F.shiftright("pair", 32).alias("a_id"),
            F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b_id"),
        )
        .agg(F.sum("documents").alias("documents"))
    )
    # Each window partition is bounded by B's vocabulary size, since an A id has at most one pair per B id.
    return counts_df.withColumn(
        "is_best",
        F.col("documents") == F.max("documents").over(Window.partitionBy("a_id")),
    )


def score_links(
    aligned_df: DataFrame, max_broadcast_pairs: int = MAX_BROADCAST_PAIRS
) -> DataFrame:
    """Replace each row's ``pairs`` and ``times`` with ``n_best`` and ``count_sum``, based on corpus-wide counts.

    ``n_best`` is the number of links whose pair ``count_pairs`` marks as ``is_best``. ``count_sum`` is the sum of the
    pair's document frequency over all links. Both are 0 for a row with no links.

    The input is materialized so that texts are tokenized only once. To avoid join skew from hot keys, up to
    ``max_broadcast_pairs`` of the most frequent pairs are broadcast. Only links of rarer pairs are shuffled.
    """
    aligned_df = stored(aligned_df.drop("n_best", "count_sum"), compression="zstd")
    pair_key = (F.shiftleft("a_id", 32) + F.col("b_id")).alias("pair")
    counts_df = stored(count_pairs(aligned_df).select(pair_key, "documents", "is_best"))
    fits_broadcast = counts_df.count() <= max_broadcast_pairs
    frequent_df = (
        counts_df
        if fits_broadcast
        else counts_df.orderBy(F.desc("documents"), "pair").limit(max_broadcast_pairs)
    )
    lookup_table = frequent_df.toArrow().sort_by("pair")
    broadcast_counts = aligned_df.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in lookup_table.columns]
    )

    @F.arrow_udf(
        "n_best long, count_sum long, rare array<struct<pair: long, times: long>>"
    )
    def score_frequent_pairs(
        packed_pairs: pa.Array, packed_counts: pa.Array
    ) -> pa.Array:
        frequent_pairs, doc_counts, is_best = (
            np.append(column, 0) for column in broadcast_counts.value
        )
        scores = []
        for row_slice in iter_bounded_slices(packed_pairs, 8 * BATCH_BYTES):
            (pairs, row_indices), (link_counts, _) = _unpack_binary(
                packed_pairs[row_slice], PAIR
            ), _unpack_binary(packed_counts[row_slice], TIMES)
            positions, offsets = np.searchsorted(
                frequent_pairs[:-1], pairs
            ), np.searchsorted(row_indices, range(row_slice.stop - row_slice.start + 1))
            is_rare = (frequent_pairs[positions] != pairs) | (
                positions == len(frequent_pairs) - 1
            )
            sums = [
                _sum_segments(
                    np.where(is_rare, 0, link_counts) * values[positions], offsets
                )
                for values in (is_best, doc_counts)
            ]
            rare_pairs = pa.StructArray.from_arrays(
                [pairs[is_rare], link_counts[is_rare].astype(np.int64)],
                ["pair", "times"],
            )
            rare_pairs = pa.ListArray.from_arrays(
                np.searchsorted(np.flatnonzero(is_rare), offsets).astype(np.int32),
                rare_pairs,
            )
            scores.append(
                pa.StructArray.from_arrays(
                    [*sums, rare_pairs], ["n_best", "count_sum", "rare"]
                )
            )
        return pa.concat_arrays(scores)

    row_struct = F.struct(
        *[f"`{name}`" for name in aligned_df.drop("pairs", "times").columns]
    ).alias("row")
    scored_df = aligned_df.select(
        row_struct, score_frequent_pairs("pairs", "times").alias("scores")
    ).select("row", "scores.*")
    if fits_broadcast:
        return scored_df.select("row.*", "n_best", "count_sum")

    scored_df = stored(scored_df.withColumn("row_no", F.monotonically_increasing_id()))
    link_count = F.col("times")
    rare_scores_df = (
        scored_df.select("row_no", F.inline("rare"))
        .join(counts_df, "pair")
        .groupBy("row_no")
        .agg(
            F.sum(F.when(F.col("is_best"), link_count)).alias("rare_n_best"),
            F.sum(link_count * F.col("documents")).alias("rare_count_sum"),
        )
    )
    totals = [
        (F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))).alias(name)
        for name in ("n_best", "count_sum")
    ]
    return scored_df.join(rare_scores_df, "row_no", "left").select("row.*", *totals)


# Executor-side helpers


def _load_byte_bpe_vocabulary(tokenizer_json: bytes) -> _Vocabulary:
    # Disable tokenizer parallelism because Spark already runs one task per core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_buffer(tokenizer_json)
    tokenizer.encode_special_tokens = True
    # Byte-level BPE maps printable bytes to themselves and the rest, in order, to code points starting at 256.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_decoder = dict(enumerate(sorted(set(range(256)) - set(printable)), start=256))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(tokenizer.get_vocab_size())
    )
    return _Vocabulary(
        lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ],
        pa.array(
            [
                token.translate(byte_decoder).encode("latin-1", "replace")
                for token in tokens
            ],
            pa.large_binary(),
        ),
    )


def _load_sentencepiece_vocabulary(model_proto: bytes) -> _Vocabulary:
    processor = SentencePieceProcessor(model_proto=model_proto)
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x[0-9A-F]{2}>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in processor.id_to_piece(list(range(len(processor))))
    ]
    # Strip the leading space because SentencePiece adds its own.
    return _Vocabulary(
        lambda texts: processor.encode([text[1:] for text in texts], num_threads=1),
        pa.array(token_bytes, pa.large_binary()),
    )


def _pretokenize(texts: pa.Array, word_by_word: bool) -> tuple[pa.Array, np.ndarray]:
    """Prefix each text with a space and return the words, with their leading spaces, and each text's word offset.

    Texts are split only at a space that does not follow whitespace or the start of the text and is not the last byte.
    """
    prefixed_texts = [b" " + text if text else b"" for text in texts.to_pylist()]
    text_offsets = np.cumsum([0, *map(len, prefixed_texts)])
    data = np.frombuffer(b"".join(prefixed_texts), np.uint8)
    is_word_start = np.zeros(len(data) + 1, bool)
    if word_by_word:
        spaces = np.flatnonzero(data[2:] == ord(" ")) + 2
        # Non-ASCII whitespace has one of these as its second-to-last byte. A few other characters also match.
        maybe_whitespace = (data[spaces - 1] > 127) & np.isin(
            data[spaces - 2], [0xC2, 0x80, 0x81, 0x9A, 0xA0]
        )
        is_word_start[spaces[(data[spaces - 1] > ord(" ")) & ~maybe_whitespace]] = True
        is_word_start[np.maximum(text_offsets - 1, 0)] = False
    is_word_start[text_offsets] = True
    word_offsets = np.flatnonzero(is_word_start)
    words = pa.Array.from_buffers(
        pa.large_binary(),
        len(word_offsets) - 1,
        [None, pa.py_buffer(word_offsets), pa.py_buffer(data)],
    )
    return words, np.searchsorted(word_offsets, text_offsets)


def _align_words(words: pa.Array, *vocabularies: _Vocabulary) -> pa.RecordBatch:
    """Return each word's counts, serialized groups and links, or flag it if it fails either tokenizer's round trip."""
    texts = [word.decode(errors="replace") for word in words.to_pylist()]
    is_lossless = True
    tokens = []
    for vocabulary in vocabularies:
        id_lists = list(
            chain.from_iterable(
                vocabulary.encode(list(batch))
                for batch in batched(texts, WORDS_PER_CALL)
            )
        )
        tokens.append(pa.array(id_lists, pa.list_(pa.int64())))
        decoded = _concat_segments(
            vocabulary.spellings.take(tokens[-1].values), tokens[-1].offsets, b""
        )
        is_lossless &= pc.equal(decoded, words).to_numpy(zero_copy_only=False)

    ids, end_offsets, token_offsets = [], [], []
    for vocabulary, id_lists in zip(vocabularies, tokens):
        token_counts = id_lists.value_lengths().to_numpy()
        ids.append(id_lists.values.to_numpy()[np.repeat(is_lossless, token_counts)])
        end_offsets.append(
            np.cumsum(pc.binary_length(vocabulary.spellings).to_numpy()[ids[-1]])
        )
        token_offsets.append(np.append(0, np.cumsum(token_counts * is_lossless)))
    # Every word boundary is a token boundary in both tokenizers, so all words can be aligned as one concatenated text.
    alignment = align_end_offsets(*end_offsets)
    group_offsets = np.searchsorted(alignment.group_ends_a, token_offsets[0], "right")
    link_offsets = np.searchsorted(alignment.links_a, token_offsets[0])
    serialized_ids = [
        _concat_segments(
            pa.array(token_ids).cast(pa.large_string()).cast(pa.large_binary()),
            np.append(0, group_ends),
            b",",
        )
        for token_ids, group_ends in zip(ids, alignment)
    ]
    groups = pc.binary_join_element_wise(
        *serialized_ids, pa.scalar(b"|", pa.large_binary())
    )
    pairs = ids[0][alignment.links_a] << 32 | ids[1][alignment.links_b]
    return pa.record_batch(
        {
            "faults": (~is_lossless).astype(np.int32),
            **dict(
                zip(
                    COUNT_COLUMNS,
                    map(np.diff, [*token_offsets, group_offsets, link_offsets]),
                )
            ),
            "groups": _concat_segments(groups, group_offsets, b";"),
            "pairs": pa.LargeListArray.from_arrays(link_offsets, pairs),
        }
    )


def _merge_word_alignments(
    words: pa.RecordBatch, offsets: np.ndarray
) -> dict[str, pa.Array]:
    """Merge aligned ``words`` into per-text columns by ``offsets``. A text is empty if any word fails to round-trip."""
    is_lossless = _sum_segments(words["faults"].to_numpy(), offsets) == 0
    if not is_lossless.all():
        words = words.filter(np.repeat(is_lossless, np.diff(offsets)))
        offsets = np.append(0, np.cumsum(np.diff(offsets) * is_lossless))
    counts = {
        name: _sum_segments(words[name].to_numpy(), offsets) for name in COUNT_COLUMNS
    }

    # Dictionary-encode the pairs so that a single sort deduplicates them within every text.
    dict_encoded = words["pairs"].flatten().dictionary_encode()
    order = np.argsort(dict_encoded.dictionary.to_numpy())
    link_keys = (
        np.repeat(np.arange(len(offsets) - 1), counts["n_links"]) << 32
        | np.argsort(order)[dict_encoded.indices.to_numpy()]
    )
    unique_keys, link_counts = np.unique(link_keys, return_counts=True)
    pair_offsets = np.searchsorted(unique_keys >> 32, range(len(offsets)))
    pairs = dict_encoded.dictionary.to_numpy()[order][unique_keys & 0xFFFFFFFF]
    return {
        **counts,
        "groups": _concat_segments(words["groups"], offsets, b";")
        .cast(pa.binary())
        .view(pa.string()),
        "pairs": _pack_binary(pairs.astype(PAIR), pair_offsets),
        "times": _pack_binary(link_counts.astype(TIMES), pair_offsets),
    }


def _concat_segments(
    values: pa.Array, offsets: np.ndarray, separator: bytes
) -> pa.Array:
    return pc.binary_join(
        pa.LargeListArray.from_arrays(offsets, values),
        pa.scalar(separator, pa.large_binary()),
    )


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[offsets])


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(values)]
    )


def _unpack_binary(packed: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a packed binary column and the row index of each value."""
    rows = packed.to_pylist()
    lengths = [len(row) // dtype.itemsize for row in rows]
    return np.frombuffer(b"".join(rows), dtype), np.repeat(
        np.arange(len(rows)), lengths
    )
