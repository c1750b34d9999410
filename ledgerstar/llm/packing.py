"""Tokenise documents and pack them into training sequences with almost no padding, using minimum bin slack.

A document is split only if it is longer than a sequence. The pieces are hash-partitioned into shards of bounded size,
and each shard fills one sequence at a time with the multiset of its remaining piece lengths that comes closest to
the capacity (Gupta and Ho, 1999).
"""

import codecs
import os
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ledgerstar.llm.words import (
    iter_bounded_slices,
    concatenated_ranges,
    release_memory,
)
from ledgerstar.operators.publishing import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2
SEQUENCE_TOKENS = 4096
ID_BYTES = 4
ID_LIST_TYPE = pa.list_(pa.uint32())
WORDS_PER_CALL = 5000
# Letters with an unambiguous lower case, and punctuation that never appears in a contraction or special token.
LOWER_CASE = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
PUNCTUATION = '!"#$%&()*+,./:;=?@'
PLAIN_WORD_PATTERN = f"^[A-ZÀ-ÖØ-Þ{LOWER_CASE}]+[{PUNCTUATION}]*$"
PLAIN_RUN_PATTERN = f"^([{LOWER_CASE}]+|[{PUNCTUATION}]+)$"
# A byte-level vocabulary maps each visible Latin-1 character to itself, and the other bytes to U+0100 and onwards.
NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
BYTE_TO_UNICODE = "".join(
    chr(256 + NON_PRINTABLE_BYTES.index(byte) if byte in NON_PRINTABLE_BYTES else byte)
    for byte in range(256)
)
# A tokenizer supports word-by-word encoding if both encoding modes produce the same ids for this text.
PROBE_TEXT = "The  Café's 24 WORDS,\n(größer)... end?!"


def packed_document_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in 4,096-token sequences, with a checksum of its token ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    tokenizer_path = f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}"
    pieces = tokenize_into_pieces(documents, tokenizer_path, word_by_word=True)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    ).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def tokenize_into_pieces(
    documents: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_TOKENS,
    eod_id: int = END_OF_DOCUMENT_ID,
    word_by_word: bool = False,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Tokenise each ``text`` in full, append ``eod_id``, and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (the piece's token offset in the document), ``length``, ``doc_tokens`` and ``ids``
    (little-endian uint32). A null or empty text gives one piece containing only ``eod_id``. Every row is tokenised,
    including duplicates and rows with a null id. Other columns are ignored, and empty input gives empty output.

    ``word_by_word`` encodes each distinct word of a batch once, which is several times faster. It requires a byte-level
    tokenizer that lower-cases, drops whitespace and splits letters from punctuation; others raise ``ValueError``.
    ``batch_bytes`` trades speed for memory: batches are split to about that size, and memory is released after each.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    if word_by_word:
        probe_args = (Tokenizer.from_str(tokenizer_json), [pa.array([PROBE_TEXT])])
        if list(_encode_word_by_word(*probe_args)) != list(
            _encode_whole_texts(*probe_args)
        ):
            raise ValueError(
                f"{tokenizer_path} gives other ids word by word than for a whole text"
            )
    tokenizer_broadcast = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(tokenizer_broadcast.value)
        for batch in batches:
            parts = [
                batch[part] for part in iter_bounded_slices(batch["text"], 1 << 20)
            ]
            encode = _encode_word_by_word if word_by_word else _encode_whole_texts
            for part, tokens in zip(
                parts, encode(tokenizer, [part["text"] for part in parts])
            ):
                ids = tokens.values.to_numpy()
                ends = tokens.offsets.to_numpy()[1:]
                doc_tokens = np.diff(ends, prepend=0).astype(np.int64) + 1
                n_pieces = -(-doc_tokens // capacity)
                rows = np.repeat(np.arange(len(part)), n_pieces)
                starts = (
                    concatenated_ranges(np.zeros_like(n_pieces), n_pieces) * capacity
                )
                lengths = np.minimum(doc_tokens[rows] - starts, capacity)
                pieces = np.split(
                    np.insert(ids.astype("<u4"), ends, eod_id), np.cumsum(lengths)[:-1]
                )
                yield pa.record_batch(
                    {
                        "doc_id": part["doc_id"].take(rows),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_tokens[rows],
                        "ids": [piece.tobytes() for piece in pieces],
                    }
                )

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[part]
            for batch in batches
            for part in iter_bounded_slices(batch["text"], batch_bytes)
        ):
            release_memory()
            yield batch

    def tokenize_low_memory(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from tokenize(split_batches(batches))
        release_memory()

    texts = documents.select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    ).fillna({"text": ""})
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    return texts.mapInArrow(tokenize_low_memory if batch_bytes else tokenize, schema)


def _encode_whole_texts(
    tokenizer: Tokenizer, parts: list[pa.Array]
) -> Iterator[pa.ListArray]:
    """Yield an array of token id lists for each array of texts."""
    for texts in parts:
        encodings = tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        yield pa.array([encoding.ids for encoding in encodings], ID_LIST_TYPE)


def _encode_word_by_word(
    tokenizer: Tokenizer, parts: list[pa.Array]
) -> Iterator[pa.ListArray]:
    """Encode like ``_encode_whole_texts``, but tokenise each distinct word once, normalising "The," to "the ,".

    Normalisation and pre-tokenisation take most of the tokenizer's time but leave a plain run of letters or of
    punctuation unchanged, so such runs are passed directly to the BPE model.
    """
    apply_bpe = tokenizer.model.tokenize

    def encode_via_lookup(
        parts: list[pa.Array], encode: Callable[[pa.Array], Iterator[pa.ListArray]]
    ) -> Iterator[pa.ListArray]:
        word_lists = [pc.ascii_split_whitespace(texts) for texts in parts]
        word_offsets = [words.offsets.to_numpy() for words in word_lists]
        dict_array = (
            pa.chunked_array([words.flatten() for words in word_lists], pa.string())
            .dictionary_encode()
            .combine_chunks()
        )
        del word_lists
        ids_by_word = pa.chunked_array(
            encode(dict_array.dictionary), ID_LIST_TYPE
        ).combine_chunks()
        start = 0
        for offsets in word_offsets:
            tokens = ids_by_word.take(dict_array.indices[start : start + offsets[-1]])
            start += offsets[-1]
            yield pa.ListArray.from_arrays(tokens.offsets.take(offsets), tokens.values)

    def normalize_and_encode(words: pa.Array) -> Iterator[pa.ListArray]:
        lower = pc.utf8_lower(words)
        normalized = pc.binary_join_element_wise(
            pc.ascii_rtrim(lower, PUNCTUATION), pc.utf8_ltrim(lower, LOWER_CASE), " "
        )
        return encode_via_lookup(
            [
                pc.if_else(
                    pc.match_substring_regex(words, PLAIN_WORD_PATTERN),
                    normalized,
                    words,
                )
            ],
            encode_words,
        )

    def encode_words(words: pa.Array) -> Iterator[pa.ListArray]:
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words[start : start + WORDS_PER_CALL]
            is_plain = pc.match_substring_regex(batch, PLAIN_RUN_PATTERN).to_numpy(
                False
            )
            byte_level_text, _ = codecs.charmap_decode(
                " ".join(batch.filter(is_plain).tolist()).encode(),
                None,
                BYTE_TO_UNICODE,
            )
            runs = (
                byte_level_text.split(BYTE_TO_UNICODE[ord(" ")])
                if byte_level_text
                else []
            )
            plain_ids = pa.array(
                [[token.id for token in apply_bpe(run)] for run in runs], ID_LIST_TYPE
            )
            encoded = pa.concat_arrays(
                [plain_ids, *_encode_whole_texts(tokenizer, [batch.filter(~is_plain)])]
            )
            yield encoded.take(
                np.where(
                    is_plain, np.cumsum(is_plain), len(runs) + np.cumsum(~is_plain)
                )
                - 1
            )

    return encode_via_lookup(parts, normalize_and_encode)


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = 8000
) -> DataFrame:
    """Bin-pack pieces by ``length`` into sequences of at most ``capacity`` tokens.

    Adds ``sequence_id`` and ``offset``, which replace input columns of those names; all other columns pass through.
    Pieces in a sequence are contiguous from offset zero. Sequence ids are unique but not consecutive. Shards of about
    ``shard_pieces`` pieces are packed independently, and the result does not depend on how the input is partitioned.
    Duplicate pieces are all packed, and are salted by row position only if there are enough copies to overflow a
    shard. Empty input gives empty output.
    """
    spark = pieces.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark))
    hashed_pieces = (
        pieces.drop("sequence_id", "offset")
        .select(F.struct("*").alias("piece"))
        .withColumns(
            {"draw": F.xxhash64("piece"), "position": F.monotonically_increasing_id()}
        )
        .checkpoint()
    )
    n_shards = max(1, ceil(hashed_pieces.count() / shard_pieces))
    # There are fewer hot keys than shards, which bounds the broadcast size.
    hot_keys = (
        hashed_pieces.groupBy("draw").count().filter(F.col("count") > shard_pieces)
    )
    shard_hash = F.when(F.isnull("count"), F.col("draw")).otherwise(
        F.xxhash64("position")
    )

    def pack_shard(key: tuple[pa.Scalar, ...], shard: pa.Table) -> pa.Table:
        lengths = pc.struct_field(shard["piece"], "length").to_numpy()
        rows_by_length = defaultdict(list)
        for row in np.argsort(shard["draw"].to_numpy()).tolist():
            rows_by_length[int(lengths[row])].append(row)

        sequence_ids, offsets = np.empty((2, len(shard)), np.int64)
        for bin_idx, bin_lengths in enumerate(
            minimum_slack_bins(Counter(lengths.tolist()), capacity)
        ):
            rows = [rows_by_length[length].pop() for length in bin_lengths]
            sequence_ids[rows] = bin_idx * n_shards + key[0].as_py()
            offsets[rows] = np.cumsum(bin_lengths) - bin_lengths
        return pa.table(
            {"piece": shard["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    output_schema = (
        StructType([hashed_pieces.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        hashed_pieces.join(F.broadcast(hot_keys), "draw", "left")
        .groupBy(F.pmod(shard_hash, F.lit(n_shards)))
        .applyInArrow(pack_shard, output_schema)
        .select("piece.*", "sequence_id", "offset")
    )


def minimum_slack_bins(
    length_counts: Counter[int], capacity: int
) -> Iterator[list[int]]:
    """Yield the piece lengths assigned to each bin, given the number of pieces of each length.

    Each bin starts with the longest remaining piece, so hard-to-fit pieces do not accumulate at the end. Its free
    space is filled by subset sum over a bitset, where bit ``n`` is set if some pieces sum to ``n``. Lengths are tried
    longest first, in groups of 1, 2, 4, ... pieces, and backtracking recovers the groups that give the largest sum.
    """
    if length_counts and not 0 < min(length_counts) <= max(length_counts) <= capacity:
        raise ValueError(f"every piece must have from 1 to {capacity} tokens")
    remaining = dict(sorted(length_counts.items(), reverse=True))
    while remaining:
        longest = next(iter(remaining))
        free_space = capacity - longest
        reachable_sums = 1
        capacity_mask = (2 << free_space) - 1
        groups = []
        for length, count in remaining.items():
            if length > free_space:
                continue
            n_usable, size = min(count - (length == longest), free_space // length), 1
            while n_usable:
                size = min(size, n_usable)
                groups.append((length, size, reachable_sums))
                reachable_sums |= reachable_sums << length * size & capacity_mask
                n_usable, size = n_usable - size, 2 * size
            if reachable_sums >> free_space:
                break

        selected, target = Counter([longest]), reachable_sums.bit_length() - 1
        for length, size, previous_sums in reversed(groups):
            if not previous_sums >> target & 1:
                selected[length] += size
                target -= length * size

        # Removing pieces cannot enable a better packing, so reuse this pattern while enough pieces remain.
        repeats = min(remaining[length] // size for length, size in selected.items())
        for length, size in selected.items():
            remaining[length] -= repeats * size
            if not remaining[length]:
                del remaining[length]
        yield from [list(selected.elements())] * repeats


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per training sequence.

    Returns ``sequence_id``, ``n_tokens``, the ``pieces`` in order (for attention masks), and ``ids``, padded with
    ``pad_id`` to ``capacity`` unless the number of tokens is already a power of two.

    Pieces keep the positions assigned by ``pack_pieces``, so duplicates are preserved. A null ``doc_id`` passes
    through, and a piece with a null ``sequence_id`` or null ``ids`` is dropped. Other columns are ignored, and empty
    input gives empty output.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        capacity
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return (
        packed_pieces.dropna(subset=["sequence_id", "ids"])
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.transform("pieces", lambda piece: piece.dropFields("ids")).alias(
                "pieces"
            ),
            F.rpad(ids, (padded_length * ID_BYTES).cast("int"), padding).alias("ids"),
        )
    )
