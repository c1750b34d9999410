"""Corpus-wide deduplication of repeated line chunks and repeated word sequences.

Text is removed only if it also occurs earlier in the input: under a smaller ``doc_id``, or earlier in the same
document. The first occurrence of every line and word is therefore kept, although the first occurrence of a sequence
may be removed by two other duplicates that overlap it. Both jobs handle edge cases the same way:

- Rows with the same id and text are treated as one document and get the same result.
- Different texts with the same id are treated as separate documents, ordered by text hash.
- Rows with a null id cannot be ordered. They are returned unchanged and do not affect other rows.
- Null text stays null and counts as zero lines and words. Long texts are not truncated. Empty input gives empty output.

Both jobs first find candidates using only hashes, so the texts are shuffled just once, to remove the duplicates.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count, groupby, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.llm.words import (
    iter_bounded_slices,
    concatenated_ranges,
    rolling_hashes,
    mix64,
    split_words,
)
from ledgerstar.operators.publishing import create_scratch_folder, stored

CHUNK_SEEDS = 12
MIN_CHUNK_BYTES = 16
MAX_CHUNK_LINES = 16
# A chunk's first and last non-blank line, followed by the bounds it may be extended to.
CHUNK_FIELDS = ["first", "last", "reach_first", "reach_last"]

# Each bucket of the block index is searched in memory; this much text yields about two million probes.
TEXT_BYTES_PER_BUCKET = 12 << 20
# Maximum number of packs a text slice is partitioned into, which leaves about 80 probes per pack.
MAX_FAN_OUT = 4096
BUCKETS_PER_TASK = 32
PACKS_SCHEMA = "bucket int, entries int, first_id long, columns array<binary>"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with duplicate line chunks removed, plus its total and removed line counts."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeated_line_chunks(documents.select("doc_id", "text"))


def remove_repeated_line_chunks(
    documents: DataFrame,
    seeds: int = CHUNK_SEEDS,
    min_chunk_bytes: int = MIN_CHUNK_BYTES,
) -> DataFrame:
    """Remove content-defined line chunks that exactly duplicate a chunk starting earlier in the corpus.

    ``line_chunks`` picks chunk boundaries with a rolling hash. Chunks that share a hash are compared byte for byte,
    and all but the first occurrence are removed. Each removal is then extended line by line over adjacent duplicates,
    so a duplicate passage containing a chunk is removed in full. A single line, or a span under ``min_chunk_bytes``
    (e.g. two closing braces), never forms a chunk; a run of identical lines is collapsed to one.

    There are no false positives, but a short passage may contain no chunk and be missed. For two lines the probability
    is ``0.75 ** seeds``, and it drops quickly with each extra line. Fewer ``seeds`` (max 32) give fewer, longer chunks.

    Blank lines are ignored when chunking and comparing. Each is kept or removed with the preceding non-blank line;
    leading blank lines follow the first non-blank line.

    Returns the input rows and columns with ``text`` deduplicated, plus ``n_lines`` and ``n_removed_lines``, which
    overwrite input columns with those names. A document with all lines removed is kept with empty text. See the module
    docstring for null and duplicate row handling.
    """
    if not 1 <= seeds <= 32:
        raise ValueError("a rolling hash has the bits for 1 to 32 seeds")
    scratch_dir = create_scratch_folder(documents.sparkSession)
    source = documents.drop("n_lines", "n_removed_lines").alias("source")
    doc_id = F.col("source.doc_id").cast("long")
    text = F.col("source.text").cast("string")
    source_columns = [F.col(f"source.`{name}`") for name in source.columns]

    def hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[part]
            for batch in batches
            for part in iter_bounded_slices(batch["text"])
        ):
            chunks = [
                line_chunks(_get_non_blank_lines(text)[1], seeds, min_chunk_bytes)
                for text in batch["text"].to_pylist()
            ]
            fields = (
                np.array(
                    [chunk for doc_chunks in chunks for chunk in doc_chunks], np.uint64
                )
                .reshape(-1, 5)
                .T.view(np.int64)
            )
            keys = batch.select(["doc_id", "text_hash"]).take(
                np.repeat(np.arange(len(batch)), list(map(len, chunks)))
            )
            yield pa.record_batch(
                [*keys.columns, *fields],
                [*keys.schema.names, *CHUNK_FIELDS, "chunk_hash"],
            )

    multiline_docs = source.filter(doc_id.isNotNull() & text.contains("\n"))
    keyed_docs = multiline_docs.select(
        doc_id.alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        text.cast("binary").alias("text"),
    )
    schema = ", ".join(
        f"{name} long" for name in ["doc_id", "text_hash", *CHUNK_FIELDS, "chunk_hash"]
    )
    chunks = stored(keyed_docs.mapInArrow(hash_chunks, schema), scratch_dir)
    # Materialize the aggregate so both join sides are plain shuffles, which lets Spark split skewed partitions.
    duplicate_hashes = stored(
        chunks.groupBy("chunk_hash").count().filter(F.col("count") > 1).drop("count"),
        scratch_dir,
    )
    candidates = chunks.join(duplicate_hashes, "chunk_hash", "left_semi").groupBy(
        "doc_id", "text_hash"
    )
    candidates = stored(
        candidates.agg(F.collect_set(F.array(*CHUNK_FIELDS)).alias("chunks")),
        scratch_dir,
    )

    def extract_candidate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[part]
            for batch in batches
            for part in iter_bounded_slices(batch["text"])
        ):
            rows, spans, contents = [], [], []
            for row, (text, chunks) in enumerate(
                zip(batch["text"].to_pylist(), batch["chunks"].to_pylist())
            ):
                _, lines = _get_non_blank_lines(text)
                for first, last in _get_candidate_spans(chunks):
                    rows.append(row)
                    spans.append([first, last])
                    contents.append(b"\n".join(lines[first : last + 1]))
            keys = batch.select(["doc_id", "text_hash"]).take(rows)
            yield pa.record_batch(
                [*keys.columns, spans, contents], [*keys.schema.names, "run", "content"]
            )

    # Both joins keep all columns and are null-safe, so Spark can reuse the exchange and shuffle the texts only once.
    join_condition = doc_id.eqNullSafe(F.col("found.doc_id")) & (
        F.xxhash64(text) == F.col("found.text_hash")
    )
    non_text_columns = [
        column.alias(f"column_{index}")
        for index, column in enumerate(source_columns)
        if source.columns[index] != "text"
    ]
    # Group candidates by content so that hash collisions are not treated as duplicates.
    first_occurrences = (
        source.join(candidates.alias("found"), join_condition)
        .select("found.*", text.cast("binary").alias("text"), *non_text_columns)
        .mapInArrow(
            extract_candidate_spans,
            "doc_id long, text_hash long, run array<long>, content binary",
        )
        .groupBy("content")
        .agg(F.min(F.struct("doc_id", "text_hash", "run")).alias("first"))
        .groupBy("first.doc_id", "first.text_hash")
        .agg(F.collect_list("first.run").alias("firsts"))
    )

    @F.arrow_udf("text binary, n_removed long")
    def deduplicate_lines(
        texts: pa.Array, chunks: pa.Array, first_seen_spans: pa.Array
    ) -> pa.Array:
        rows = zip(texts, chunks, first_seen_spans)
        cleaned = [
            (
                _remove_duplicate_lines(*(field.as_py() for field in row))
                if row[0].is_valid
                else None
            )
            for row in rows
        ]
        return pa.array(
            cleaned, pa.struct({"text": pa.binary(), "n_removed": pa.int64()})
        )

    matches = candidates.join(first_occurrences, ["doc_id", "text_hash"], "left").alias(
        "found"
    )
    candidate_text = F.when(F.isnotnull("found.chunks"), text.cast("binary"))
    # Mark the UDF nondeterministic so Spark does not inline it into every downstream filter on its result.
    dedup_result = deduplicate_lines.asNondeterministic()(
        candidate_text, "found.chunks", "found.firsts"
    )
    n_lines = F.coalesce(
        F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1,
        F.lit(0),
    )
    deduplicated = source.join(matches, join_condition, "left").select(
        F.struct(*source_columns).alias("row"),
        dedup_result.alias("cut"),
        n_lines.cast("long").alias("n_lines"),
    )
    cleaned = F.coalesce(
        F.col("cut.text").cast("string"), F.col("row.text").cast("string")
    )
    return deduplicated.select(
        *[
            (cleaned if name == "text" else F.col("row")[name]).alias(name)
            for name in source.columns
        ],
        "n_lines",
        F.coalesce("cut.n_removed", F.lit(0)).alias("n_removed_lines"),
    )


def line_chunks(
    lines: Sequence[bytes], seeds: int, min_chunk_bytes: int
) -> list[tuple[int, int, int, int, int]]:
    """Split non-blank lines into content-defined chunks and return the ``CHUNK_FIELDS`` and hash of each.

    A cyclic-polynomial rolling hash is computed over each pair of adjacent line hashes. Each seed uses two of its bits:
    one marks the pair as a chunk start and the other as a chunk end. A chunk spans from a start to the nearest end for
    the same seed that meets the minimum size, up to ``MAX_CHUNK_LINES``. The first line pair of a text is a start, and
    the last an end, for every seed. Both boundaries lie inside the chunk, so a passage is chunked the same way
    regardless of its offset or surrounding text.

    A chunk may be extended into an adjacent chunk, but not across it, since that chunk is compared separately.
    """
    hashes = list(map(xxhash.xxh3_64_intdigest, lines))
    seed_mask = (1 << seeds) - 1
    pair_hashes = [
        (prev_hash << 1 | prev_hash >> 63) ^ next_hash
        for prev_hash, next_hash in pairwise(hashes)
    ]
    sizes = [len(line.strip()) for line in lines]
    last_line = len(lines) - 1
    spans = []
    for first, bits in enumerate(pair_hashes):
        start_mask = bits & seed_mask if first else seed_mask
        size = sizes[first]
        limit = first + MAX_CHUNK_LINES - 1
        for last in range(first + 1, min(limit, last_line) + 1) if start_mask else ():
            size += sizes[last]
            if size >= min_chunk_bytes and (
                start_mask & pair_hashes[last - 1] >> 32 or last in (limit, last_line)
            ):
                spans.append((first, last))
                break

    chunks = []
    for index, (first, last) in enumerate(spans):
        left, right = index - 1, index + 1
        while left >= 0 and spans[left][1] >= last:
            left -= 1
        while right < len(spans) and spans[right][1] <= last:
            right += 1
        max_extent = spans[left][0] + 1 if left >= 0 else 0, (
            spans[right][1] - 1 if right < len(spans) else last_line
        )
        chunks.append(
            (
                first,
                last,
                *max_extent,
                xxhash.xxh3_64_intdigest(b"\n".join(lines[first : last + 1])),
            )
        )
    return chunks


def _get_non_blank_lines(text: bytes) -> tuple[list[int], list[bytes]]:
    """Return the indices and contents of the non-blank lines in a text."""
    lines = text.split(b"\n")
    indices = [index for index, line in enumerate(lines) if line.strip(b" \t\r")]
    return indices, [lines[index] for index in indices]


def _get_candidate_spans(chunks: list[list[int]]) -> set[tuple[int, int]]:
    """Return the candidate chunk spans, plus every adjacent line pair within their extension bounds."""
    line_pairs = {
        (line, line + 1) for _, _, first, last in chunks for line in range(first, last)
    }
    return line_pairs | {(first, last) for first, last, _, _ in chunks}


def _remove_duplicate_lines(
    text: bytes, chunks: list[list[int]], first_seen_spans: list[list[int]] | None
) -> tuple[bytes, int]:
    """Remove duplicate chunks and their extensions, returning the cleaned text and the number of lines removed."""
    duplicate_spans = _get_candidate_spans(chunks) - set(
        map(tuple, first_seen_spans or [])
    )
    removed = set()
    for first, last, min_first, max_last in chunks:
        if (first, last) in duplicate_spans:
            while first > min_first and (first - 1, first) in duplicate_spans:
                first -= 1
            while last < max_last and (last, last + 1) in duplicate_spans:
                last += 1
            removed.update(range(first, last + 1))
    lines = text.split(b"\n")
    bounds = [0, *_get_non_blank_lines(text)[0][1:], len(lines)]
    retained_lines = [
        line
        for index, span in enumerate(pairwise(bounds))
        if index not in removed
        for line in lines[slice(*span)]
    ]
    return b"\n".join(retained_lines), len(lines) - len(retained_lines)


def document_repeat_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return per-document total and removed word counts and the remainder's SHA-256."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \x09-\x0D]+", " ")
    )
    return remove_repeated_substrings(documents, window_words=20).select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def remove_repeated_substrings(
    documents: DataFrame,
    window_words: int = 20,
    text_bytes_per_bucket: int = TEXT_BYTES_PER_BUCKET,
    max_fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove every word in a window of ``window_words`` words that duplicates one starting earlier in the corpus.

    Texts are split into non-overlapping half-window blocks, so every window contains a full block. The blocks are
    indexed and probed with a rolling hash at every word. Each hit, and each block it matched, is then extended in both
    directions to the windows that contain it. These windows are sorted by a 96-bit digest rather than compared
    pairwise, which avoids quadratic cost on heavily duplicated passages. Finally, duplicate windows are merged into
    maximal spans and removed.

    The index has one bucket per ``text_bytes_per_bucket``, and probes are shuffled to their buckets in packed rows
    (packs). To keep packs full at any bucket count, each shuffle partitions probes at most ``max_fan_out`` ways and
    later shuffles refine the partitioning, as in a radix sort. With the defaults, one shuffle handles 50 GB of text
    and two handle 200 TB.

    Words are delimited by ASCII whitespace and compared exactly, and windows are matched against the original input.
    Returns ``doc_id``, the cleaned ``text``, ``n_words``, ``n_removed`` and ``repeats`` (the removed spans as start
    word and length). Other columns are dropped. See the module docstring for null and duplicate row handling.
    """
    spark = documents.sparkSession
    block_words = (window_words + 1) // 2
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        ceil(text_bytes / text_bytes_per_bucket),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    tasks = max(min(n_buckets, max_fan_out), n_buckets // BUCKETS_PER_TASK)
    # Each shuffle routes an entry to a narrower bucket range containing its target. The last range is a single bucket.
    n_shuffles = next(n for n in count(1) if max(max_fan_out, 2) ** n >= n_buckets)
    ranges = [
        ceil(n_buckets ** (1 / n_shuffles)) ** power
        for power in reversed(range(n_shuffles))
    ]

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[part]
            for batch in batches
            for part in iter_bounded_slices(batch["text"])
        ):
            words = split_words(batch["text"])
            n_words = np.diff(words.bounds)
            n_probes = np.where(n_words >= window_words, n_words - block_words + 1, 0)
            hashes = rolling_hashes(words.hashes(), block_words)[
                concatenated_ranges(words.bounds[:-1], n_probes)
            ]
            ids = np.repeat(batch["doc_id"].to_numpy(), n_probes)
            starts = concatenated_ranges(np.zeros_like(n_probes), n_probes)
            # The low bit flags probes that are also blocks. Key collisions only cause extra window comparisons.
            keys = mix64(hashes) << np.uint64(1) | (starts % block_words == 0)

            # A hash duplicated within the slice is already a hit, so send it to its bucket only once.
            order = np.argsort(keys)
            dups = np.flatnonzero(np.diff(keys[order] >> np.uint64(1)) == 0)
            distinct = np.delete(np.arange(len(order)), order[dups])
            matched = np.union1d(order[dups], order[dups + 1])
            bucket_ids = (keys[distinct] >> np.uint64(32)).astype(
                np.uint32
            ) % np.uint32(n_buckets)
            yield from _pack_buckets(
                ranges[0],
                bucket_ids,
                ids[distinct],
                starts[distinct],
                keys[distinct].astype(np.uint32),
            )
            yield from _pack_buckets(
                ranges[0],
                _assign_resolved_buckets(ids[matched], n_buckets),
                ids[matched],
                starts[matched],
            )

    def probe_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket, columns in _unpack_buckets(batches):
            positions = pa.record_batch(
                {"hit_id": columns[0], "start": columns[1].astype(np.int32)}
            )
            if bucket >= 0:
                # Sorting places each block directly after its matching probes and any identical blocks.
                sorted_keys = np.sort(columns[2])
                hit_blocks = sorted_keys[1:][sorted_keys[:-1] | 1 == sorted_keys[1:]]
                positions = positions.filter(
                    pc.is_in(columns[2] | 1, pa.array(hit_blocks))
                )
            yield positions

    # Sorting keeps id deltas small and ensures that a retried task produces identical slices.
    hits = (
        texts.dropna()
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(generate_probes, PACKS_SCHEMA)
        .transform(_shuffle_to_buckets, ranges, tasks)
        .mapInArrow(probe_blocks, "hit_id long, start int")
        .groupBy("hit_id")
        .agg(F.sort_array(F.collect_list("start")).alias("hits"))
    )
    # The probe shuffle is the largest in the job. Have Spark delete its files as soon as the hits are written,
    # rather than at the next garbage collection.
    hits_path = f"{create_scratch_folder(spark)}/hits"
    original_cleanup = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        hits.write.parquet(hits_path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, original_cleanup)
    hits = spark.read.schema("hit_id long, hits array<int>").parquet(hits_path)

    def extend_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (
            batch[part]
            for batch in batches
            for part in iter_bounded_slices(batch["text"])
        ):
            starts, digests = [], []
            for text, text_hits in zip(batch["text"], batch["hits"]):
                words, hit_starts = (
                    text.as_py() or b""
                ).split(), text_hits.values.to_numpy()
                window_starts = np.arange(len(words) - window_words + 1)
                hit_upper_bounds = np.searchsorted(
                    hit_starts, window_starts + window_words - block_words, "right"
                )
                starts.append(
                    window_starts[
                        hit_upper_bounds > np.searchsorted(hit_starts, window_starts)
                    ]
                )
                windows = (
                    b" ".join(words[start : start + window_words])
                    for start in starts[-1].tolist()
                )
                digests.append(b"".join(map(xxhash.xxh3_128_digest, windows)))
            digest_high, digest_low = (
                np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2).T
            )
            n_windows = list(map(len, starts))
            ids, versions = (
                np.repeat(batch[name].to_numpy(), n_windows)
                for name in ("doc_id", "version")
            )
            positions = [ids, versions, np.concatenate(starts)]

            is_dup = _flag_duplicate_windows(*positions, digest_high, digest_low)
            bucket_ids = (digest_low[~is_dup] >> np.uint64(32)) % np.uint64(n_buckets)
            yield from _pack_buckets(
                ranges[0],
                bucket_ids,
                *(
                    column[~is_dup]
                    for column in [
                        *positions,
                        digest_high,
                        digest_low.astype(np.uint32),
                    ]
                ),
            )
            yield from _pack_buckets(
                ranges[0],
                _assign_resolved_buckets(ids[is_dup], n_buckets),
                *(column[is_dup] for column in positions),
            )

    def find_duplicate_windows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for bucket, (ids, versions, starts, *digest) in _unpack_buckets(batches):
            positions = {
                "seen_id": ids,
                "version": versions.astype(np.int64),
                "start": starts.astype(np.int32),
            }
            is_dup = (
                _flag_duplicate_windows(ids, versions, starts, *digest)
                if bucket >= 0
                else np.ones(len(ids), bool)
            )
            yield pa.record_batch(positions).filter(is_dup)

    # Both joins with the texts are null-safe, so Spark can reuse the exchange and shuffle the texts only once.
    version = F.crc32("text")
    duplicate_windows = (
        texts.join(hits, F.col("doc_id").eqNullSafe(F.col("hit_id")))
        .select(
            "doc_id",
            F.coalesce(version, F.lit(0)).alias("version"),
            F.col("text").cast("binary"),
            "hits",
        )
        .sortWithinPartitions("doc_id", "version")
        .mapInArrow(extend_hits, PACKS_SCHEMA)
        .transform(_shuffle_to_buckets, ranges, tasks)
        .mapInArrow(find_duplicate_windows, "seen_id long, version long, start int")
        .groupBy("seen_id", "version")
        .agg(F.collect_list("start").alias("starts"))
        .groupBy("seen_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("version", "starts"))).alias(
                "starts_by_version"
            )
        )
    )

    def remove_duplicate_spans(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        repeat_type = pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64()}))
        for batch in (
            batch[part]
            for batch in batches
            for part in iter_bounded_slices(batch["text"])
        ):
            words = split_words(batch["text"])
            n_words = np.diff(words.bounds)
            n_removed = np.zeros(len(batch), np.int64)
            cleaned = batch["text"].to_pylist()
            repeats = [[]] * len(batch)
            for row in np.flatnonzero(batch["seen"].is_valid()):
                dup_starts = np.sort(batch["seen"][row].values.to_numpy())
                gaps = np.flatnonzero(np.diff(dup_starts) > window_words)
                starts = dup_starts[np.append(0, gaps + 1)]
                ends = dup_starts[np.append(gaps, -1)] + window_words
                repeats[row], n_removed[row] = (
                    list(zip(starts, ends - starts)),
                    (ends - starts).sum(),
                )
                # Remove each span with its trailing whitespace to preserve the layout of the remaining text.
                text, offsets = (
                    cleaned[row],
                    words.starts[words.bounds[row] : words.bounds[row + 1]],
                )
                offsets = np.append(
                    offsets - offsets[0] + len(text) - len(text.lstrip()), len(text)
                )
                retained_spans = zip([0, *offsets[ends]], [*offsets[starts], len(text)])
                cleaned[row] = b"".join(
                    text[start:end] for start, end in retained_spans
                )
            columns = [
                batch["doc_id"],
                pa.array(cleaned, pa.binary()),
                n_words,
                n_removed,
            ]
            names = ["doc_id", "text", "n_words", "n_removed", "repeats"]
            yield pa.record_batch([*columns, pa.array(repeats, repeat_type)], names)

    schema = "doc_id long, text binary, n_words long, n_removed long, repeats array<struct<start: long, length: long>>"
    return (
        texts.join(
            duplicate_windows, F.col("doc_id").eqNullSafe(F.col("seen_id")), "left"
        )
        .select(
            "doc_id",
            F.col("text").cast("binary"),
            F.try_element_at("starts_by_version", version).alias("seen"),
        )
        .mapInArrow(remove_duplicate_spans, schema)
        .withColumn("text", F.col("text").cast("string"))
    )


def _flag_duplicate_windows(
    ids: np.ndarray,
    versions: np.ndarray,
    starts: np.ndarray,
    digest_high: np.ndarray,
    digest_low: np.ndarray,
) -> np.ndarray:
    """Return a boolean mask of the windows whose two-part digest also occurs at an earlier position."""
    order = np.lexsort([starts, versions, ids, digest_low, digest_high])
    is_group_start = np.ones(len(order), bool)
    is_group_start[1:] = (np.diff(digest_high[order]) != 0) | (
        np.diff(digest_low[order]) != 0
    )
    earliest = np.empty_like(order)
    earliest[order] = order[is_group_start][np.cumsum(is_group_start) - 1]
    return (
        (ids != ids[earliest])
        | (versions != versions[earliest])
        | (starts != starts[earliest])
    )


def _assign_resolved_buckets(ids: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign already-matched positions to negative buckets, hashing by document to avoid skew from hot passages."""
    return -1 - (mix64(ids.view(np.uint64)) % np.uint64(n_buckets)).astype(np.int64)


def _shuffle_to_buckets(packs: DataFrame, ranges: list[int], tasks: int) -> DataFrame:
    """Shuffle entries packed for ``ranges[0]`` to their target buckets in stages, sorting each partition by bucket.

    Intermediate buckets hold about as many entries as final ones, so every stage has the same memory bound.
    """

    def repack(
        range_size: int, next_range_size: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for bucket, columns in _unpack_buckets(batches):
            id_order = np.argsort(columns[0], kind="stable")
            *entries, range_offsets = (column[id_order] for column in columns)
            yield from _pack_buckets(
                next_range_size,
                bucket - bucket % range_size + range_offsets.astype(np.int64),
                *entries,
            )

    partition_id = F.pmod("bucket", F.lit(tasks))
    for range_size, next_range_size in pairwise(ranges):
        packs = (
            packs.repartitionById(tasks, partition_id)
            .sortWithinPartitions("bucket")
            .mapInArrow(partial(repack, range_size, next_range_size), PACKS_SCHEMA)
        )
    return packs.repartitionById(tasks, partition_id).sortWithinPartitions("bucket")


def _pack_buckets(
    range_size: int, bucket_ids: np.ndarray, ids: np.ndarray, *columns: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Pack entries into one row per bucket, delta-encoding ids and using the smallest unsigned type for each column.

    When a slice has many words per bucket, this shuffles about 6 bytes per probe, versus over 20 with one row per
    probe. Entries in the same range of ``range_size`` buckets share a pack, with their offset in the range appended as
    the last column. The task's partition id selects the pack's bucket within that range, so it is stable on retry.
    """
    if not len(ids):
        return
    if range_size > 1:
        columns = (*columns, bucket_ids % range_size)
        bucket_ids = (
            bucket_ids - columns[-1] + TaskContext.get().partitionId() % range_size
        )
    bucket_offsets = bucket_ids - bucket_ids.min()
    order = np.argsort(
        bucket_offsets.astype(np.min_scalar_type(bucket_offsets.max())), kind="stable"
    )
    bucket_ids = bucket_ids[order].astype(np.int32)
    ids = ids[order]
    bounds = np.concatenate(
        [[0], np.flatnonzero(np.diff(bucket_ids)) + 1, [len(ids)]], dtype=np.int32
    )
    starts = bounds[:-1]
    id_deltas = np.diff(ids, prepend=0).view(np.uint64)
    id_deltas[starts] = 0

    packed = []
    for values in [id_deltas, *(column[order] for column in columns)]:
        downcast = values.astype(np.min_scalar_type(values.max()))
        buffers = [
            None,
            pa.py_buffer(bounds * downcast.itemsize),
            pa.py_buffer(downcast),
        ]
        packed.append(pa.Array.from_buffers(pa.binary(), len(starts), buffers))
    row_major = pa.concat_arrays(packed).take(
        np.arange(len(packed) * len(starts)).reshape(len(packed), -1).T.ravel()
    )
    lists = pa.ListArray.from_arrays(
        np.arange(len(bounds), dtype=np.int32) * len(packed), row_major
    )
    fields = {
        "bucket": bucket_ids[starts],
        "entries": np.diff(bounds),
        "first_id": ids[starts],
        "columns": lists,
    }
    yield pa.record_batch(fields)


def _unpack_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Decode packs sorted by bucket, yielding ``(bucket, [ids, *columns])`` with all entries of each bucket."""
    bucket_slices = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(
            [*np.unique(batch["bucket"], return_index=True)[1], len(batch)]
        )
    )
    for bucket, parts in groupby(bucket_slices, lambda part: part["bucket"][0].as_py()):
        packs = pa.concat_batches(list(parts))
        n_entries = packs["entries"].to_numpy()
        columns = []
        for index in range(len(packs["columns"][0])):
            data = pc.list_element(packs["columns"], index)
            widths = pc.binary_length(data).to_numpy() // n_entries
            columns.append(np.empty(n_entries.sum(), f"u{widths.max()}"))
            for width in np.unique(widths):
                width_mask = widths == width
                values = np.frombuffer(
                    data.filter(width_mask).buffers()[2],
                    f"u{width}",
                    n_entries[width_mask].sum(),
                )
                columns[-1][np.repeat(width_mask, n_entries)] = values
        offsets = np.cumsum(columns[0].astype(np.int64))
        ids = offsets + np.repeat(
            packs["first_id"].to_numpy() - offsets[np.cumsum(n_entries) - n_entries],
            n_entries,
        )
        yield bucket, [ids, *columns[1:]]
