"""Write web pages as WARC 1.1 archives with revisit records, and read archives in parallel by byte range.

Archives have no index, and a record's magic bytes can also occur inside a payload, for example in a page about web
archives or in a crawled archive. A task that starts mid-file therefore cannot identify record boundaries on its own.
Instead, it reports every candidate offset along with the offset at which the next record would start. Only candidates
reachable through this chain from the start of the file are actual records.

Spark lists the files and PyArrow opens them, so they must be on a file system that both support, such as HDFS.
"""

import re
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.operators.publishing import (
    qualify_path,
    is_published,
    publication,
    create_scratch_folder,
    resolve_table_folder,
)

SPLIT_BYTES = 4 << 20
SPLITS_PER_TASK = 32
READ_BYTES = 8 << 10
GZIP_WINDOW = 16 + zlib.MAX_WBITS

# Magic bytes that start a record: the version line, or the gzip member header in a compressed archive.
RECORD_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*(\d{1,18})[ \t]*\r\n", re.IGNORECASE
)
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORDS = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def archived_pages(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Archive all pages, read the archives back, and return the record metadata for each page.

    A revisit reports the payload size and SHA-1 of the response it refers to. Archives are written to the new folder
    ``archive_dir``, or by default to a scratch folder that exists for the lifetime of the application.
    """
    archive_dir = archive_dir or f"{create_scratch_folder(spark)}/archives"
    write_warc(
        spark.read.parquet(f"{data_dir}/pages.parquet"),
        archive_dir,
        min_revisit_bytes=0,
    )

    records = (
        read_warc(spark, archive_dir)
        .select(
            F.try_element_at("headers", F.lit("page-id"))
            .try_cast("long")
            .alias("page_id"),
            "record_type",
            F.coalesce("refers_to", "record_id").alias("response_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            F.sha1("payload").alias("sha1"),
        )
        .checkpoint()
    )
    responses = (
        records.filter(F.col("record_type") == "response")
        .select(
            "response_id",
            F.col("page_id").alias("response_page"),
            "payload_bytes",
            "sha1",
        )
        .distinct()
    )
    return (
        records.select("page_id", "record_type", "response_id")
        .join(responses, "response_id", "left")
        .select(
            "page_id",
            "payload_bytes",
            _hex_to_base32(F.col("sha1")).alias("payload_digest"),
            "record_type",
            F.when(F.col("record_type") == "revisit", F.col("response_page")).alias(
                "refers_to"
            ),
        )
    )


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to the new ``folder``, one file per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-256: the page with the smallest id becomes a
    response and the rest become revisits of it, with no payload. With ``compress``, each record is a gzip member.
    A retried task overwrites its own file, and the folder is published only once all files are complete, so an
    interrupted write is invisible to readers and safe to retry.

    Null html becomes an empty payload and a null url becomes ``about:blank``; line breaks in urls are percent-encoded.
    Null page ids sort last. Duplicate rows are all written with the same record id, and ties on page id are broken by
    record id. Other columns are ignored. Returns the ``path`` and ``records`` count of each file written. Empty input
    produces no rows and an empty folder.
    """
    spark = pages.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark))
    if is_published(spark, folder):
        raise FileExistsError(f"{folder} already exists")

    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    url = F.replace(
        F.replace(F.col("url").cast("string"), F.lit("\r"), F.lit("%0D")),
        F.lit("\n"),
        F.lit("%0A"),
    )
    record_hash = F.md5(F.concat_ws(" ", "page_id", "sha256", "url"))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
    )
    captures = pages.select(
        F.col("page_id").cast("long"),
        F.coalesce(url, F.lit("about:blank")).alias("url"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("sha256"),
    ).withColumn("record_id", record_id)
    first_capture = F.min(F.struct(F.isnull("page_id"), "page_id", "record_id", "url"))
    # Checkpoint the aggregate so both sides of the join are plain shuffles, which lets Spark split skewed partitions.
    originals = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy(F.col("sha256").alias("shared"))
        .agg(first_capture.alias("first"), F.count("*").alias("n"))
        .filter(F.col("n") > 1)
        .select(
            "shared",
            F.col("first.record_id").alias("original_id"),
            F.col("first.url").alias("original_url"),
        )
        .checkpoint()
    )

    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    is_revisit = F.coalesce(F.col("original_id") != F.col("record_id"), F.lit(False))
    http_header = F.concat(
        F.lit(
            "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
        ),
        F.length("payload"),
        F.lit("\r\n\r\n"),
    )
    header_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(warc_date),
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original_url")),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "Page-ID": F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("block"),
    }
    header_lines = [
        F.concat(F.lit(f"{name}: "), value) for name, value in header_fields.items()
    ]
    warc_header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *header_lines).cast("binary")
    block = F.concat(
        http_header.cast("binary"), F.when(is_revisit, b"").otherwise(F.col("payload"))
    )
    records = (
        captures.join(originals, F.col("sha256") == F.col("shared"), "left")
        .withColumns({"block": block, "sha1": F.sha1("payload")})
        .select(
            F.concat(warc_header, F.lit(BLANK_LINE), "block", F.lit(BLANK_LINE)).alias(
                "record"
            )
        )
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded_records = (
            record.as_py() for batch in batches for record in batch["record"]
        )
        first_record = next(encoded_records, None)
        if first_record is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():06d}.warc{'.gz' if compress else ''}"
        temp_path = f"{root}/_{uuid.uuid4().hex}"
        record_count = 0
        with file_system.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as output:
            for record in chain([first_record], encoded_records):
                output.write(
                    zlib.compress(record, 1, GZIP_WINDOW) if compress else record
                )
                record_count += 1
        file_system.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch({"name": [file_name], "records": [record_count]})

    with publication(spark, folder) as staging_dir:
        file_system, root = pafs.FileSystem.from_uri(
            quote(qualify_path(spark, staging_dir), safe="/:@")
        )
        file_system.create_dir(root)
        files = records.mapInArrow(
            write_partition, "name string, records long"
        ).checkpoint()
    return files.select(
        F.concat(F.lit(f"{resolve_table_folder(spark, folder)}/"), "name").alias(
            "path"
        ),
        "records",
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert 40 hex digits to RFC 4648 Base32, 40 bits at a time."""
    groups = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    return F.translate(
        F.concat(*groups),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def read_warc(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read every record of the ``.warc`` and ``.warc.gz`` files in a folder, in independent splits of ``split_bytes``.

    Record boundaries are resolved by pointer jumping at two levels. Within a split, a task follows each candidate to
    the first offset beyond the split. Across splits, each self-join doubles the jump distance, so a file of ``n``
    splits takes ``log2(n)`` iterations. Each split is then read from the candidate at which the record chain enters it.

    Returns ``path``, ``offset``, ``record_type``, ``record_id``, ``refers_to``, ``url``, all ``headers`` keyed by
    lowercase name, and ``payload`` (the content block without any HTTP header). If the chain breaks before the end of
    a file, a single row of type ``damaged`` gives the offset from which the file could not be read.
    """
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark))
    listing = spark.read.load(
        resolve_table_folder(spark, folder),
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
    )
    files = listing.select("path", "length")
    n_splits = F.ceil(F.col("length") / split_bytes)
    total_splits, max_splits = (
        count or 1 for count in files.agg(F.sum(n_splits), F.max(n_splits)).first()
    )
    n_partitions = max(
        min(total_splits, spark.sparkContext.defaultParallelism),
        total_splits // SPLITS_PER_TASK,
    )

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            split = _Split(row["path"], row["split"] * split_bytes, split_bytes)
            links = [
                (offset, split.successor(offset)) for offset in split.magic_offsets()
            ]
            offsets, successors = (
                np.array([link for link in links if link[1]], np.int64).reshape(-1, 2).T
            )
            tail_indices, _ = jump_pointers(offsets, successors)
            columns = {
                "offsets": [offsets],
                "successors": [successors],
                "exits": [successors[tail_indices]],
            }
            yield pa.record_batch(
                {"path": [row["path"]], "split": [row["split"]], **columns}
            )

    candidates = (
        files.select(
            "path", F.explode(F.sequence(F.lit(0), n_splits - 1)).alias("split")
        )
        .repartition(n_partitions)
        .mapInArrow(
            find_candidates,
            "path string, split long, offsets array<long>, successors array<long>, exits array<long>",
        )
        .checkpoint()
    )

    reachable = files.select("path", F.lit(0).cast("long").alias("offset"))
    entry_offsets = reachable.union(
        candidates.select("path", F.explode(F.array_distinct("exits")))
    )
    jumps = (
        candidates.select(
            "path",
            "split",
            F.inline(F.arrays_zip("offsets", "exits")).alias("offset", "target"),
        )
        .filter(F.col("target") >= (F.col("split") + 1) * split_bytes)
        .join(entry_offsets, ["path", "offset"], "left_semi")
    )
    for _ in range((max_splits - 1).bit_length()):
        jumps = jumps.checkpoint()
        reachable = reachable.union(
            reachable.join(jumps, ["path", "offset"]).select("path", "target")
        ).checkpoint()
        next_jumps = jumps.select(
            "path", F.col("offset").alias("target"), F.col("target").alias("further")
        )
        jumps = jumps.join(next_jumps, ["path", "target"]).select(
            "path", "offset", F.col("further").alias("target")
        )

    def read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            batch.slice(index, 1).to_pylist()[0]
            for batch in batches
            for index in range(len(batch))
        ):
            split = _Split(row["path"], row["split"] * split_bytes, split_bytes)
            offsets, successors = np.array(
                [row["offsets"], row["successors"]], np.int64
            )
            _, is_record = jump_pointers(offsets, successors, row["offset"])
            records, buffered_bytes = [], 0
            for offset, end in zip(
                offsets[is_record].tolist(), successors[is_record].tolist()
            ):
                headers, payload = split.record(offset, end)
                records.append(
                    {
                        "path": row["path"],
                        "offset": offset,
                        "headers": headers,
                        "payload": payload,
                    }
                )
                buffered_bytes += len(payload)
                if buffered_bytes > SPLIT_BYTES:
                    yield pa.RecordBatch.from_pylist(records, RECORDS)
                    records, buffered_bytes = [], 0
            chain_end = int(successors[is_record].max(initial=row["offset"]))
            if chain_end < split.end:
                records.append(
                    {
                        "path": row["path"],
                        "offset": chain_end,
                        "headers": {"warc-type": "damaged"},
                    }
                )
            yield pa.RecordBatch.from_pylist(records, RECORDS)

    header_columns = {
        "record_type": "warc-type",
        "record_id": "warc-record-id",
        "refers_to": "warc-refers-to",
        "url": "warc-target-uri",
    }
    return (
        reachable.withColumn("split", F.floor(F.col("offset") / split_bytes))
        .join(candidates.drop("exits"), ["path", "split"])
        .repartition(n_partitions)
        .mapInArrow(
            read_records,
            "path string, offset long, headers map<string, string>, payload binary",
        )
        .withColumns(
            {
                column: F.try_element_at("headers", F.lit(name))
                for column, name in header_columns.items()
            }
        )
    )


def jump_pointers(
    offsets: np.ndarray, successors: np.ndarray, entry_offset: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Return each candidate's chain tail index and reachability from ``entry_offset``. Offsets must be ascending."""
    pointers = np.where(
        np.isin(successors, offsets),
        np.searchsorted(offsets, successors),
        np.arange(len(offsets)),
    )
    reachable = offsets == entry_offset
    for _ in range(len(offsets).bit_length()):
        reachable[pointers[reachable]] = True
        pointers = pointers[pointers]
    return pointers, reachable


class _Split:
    """A byte range of an archive, buffered in memory. Reads that extend past the buffer fall back to the file."""

    def __init__(self, path: str, start: int, size: int):
        file_system, file_path = pafs.FileSystem.from_uri(quote(path, safe="/:@"))
        self.file = file_system.open_input_file(file_path)
        self.compressed = path.endswith(".gz")
        self.length = self.file.size()
        self.start, self.end = start, min(start + size, self.length)
        self.held = self.file.read_at(
            min(size + READ_BYTES, self.length - start), start
        )
        # Cache of the last header scanned: its end offset, and the offset and value of each Content-Length field.
        self.header_end, self.declared = -1, []

    def read(self, offset: int, size: int) -> bytes:
        size = min(size, self.length - offset)
        if size <= 0 or offset + size <= self.start + len(self.held):
            return self.held[offset - self.start : offset - self.start + max(size, 0)]
        return self.file.read_at(size, offset)

    def magic_offsets(self) -> list[int]:
        matches = (GZIP_MAGIC if self.compressed else RECORD_MAGIC).finditer(self.held)
        return [
            self.start + match.start()
            for match in matches
            if self.start + match.start() < self.end
        ]

    def successor(self, offset: int) -> int | None:
        """Return the offset of the next record, or None if no well-formed record starts at ``offset``.

        Call with ascending offsets. Those within one header reuse its scan, so payload magic bytes cost linear time.
        """
        prefix = b""
        if not self.compressed:
            if offset > self.header_end:
                while BLANK_LINE not in prefix and len(prefix) < self.length - offset:
                    prefix = self.read(offset, max(READ_BYTES, 2 * len(prefix)))
                size = prefix.find(BLANK_LINE)
                length_matches = CONTENT_LENGTH.finditer(prefix, 0, size + 2)
                self.declared = [
                    (offset + match.start(), int(match[1])) for match in length_matches
                ]
                self.header_end = offset + size if size >= 0 else self.length
            length_index = bisect_left(self.declared, (offset,))
            if length_index == len(self.declared):
                return None
            end = self.header_end + self.declared[length_index][1] + 2 * len(BLANK_LINE)
            return end if self.read(end - 4, 4) == BLANK_LINE else None

        decompressor = zlib.decompressobj(GZIP_WINDOW)
        size = 0
        chunk_size = READ_BYTES
        while not decompressor.eof and offset < self.length:
            compressed = self.read(offset, chunk_size)
            try:
                decompressed = decompressor.decompress(compressed)
            except zlib.error:
                return None
            if (
                len(prefix) < READ_BYTES
                or RECORD_MAGIC.match(prefix)
                and BLANK_LINE not in prefix
            ):
                prefix += decompressed
            offset, size, chunk_size = (
                offset + len(compressed),
                size + len(decompressed),
                8 * READ_BYTES,
            )
        return (
            offset - len(decompressor.unused_data)
            if decompressor.eof and _parse_record_size(prefix) == size
            else None
        )

    def record(self, offset: int, end: int) -> tuple[dict[str, str], bytes]:
        """Return the headers and payload of a validated record."""
        raw = self.read(offset, end - offset)
        header, _, block = (
            zlib.decompress(raw, GZIP_WINDOW) if self.compressed else raw
        ).partition(BLANK_LINE)
        lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
            "\r\n"
        )[1:]
        headers = {
            name.lower(): value.strip(" \t")
            for name, _, value in (line.partition(":") for line in lines)
        }
        is_http = headers.get("content-type", "").startswith("application/http")
        return headers, block[:-4].partition(BLANK_LINE)[2] if is_http else block[:-4]


def _parse_record_size(prefix: bytes) -> int | None:
    """Return the size of the record that starts with ``prefix``, or None if there is no valid record header."""
    header_end = prefix.find(BLANK_LINE)
    length_match = RECORD_MAGIC.match(prefix) and CONTENT_LENGTH.search(
        prefix, 0, header_end + 2
    )
    return (
        header_end + int(length_match[1]) + 2 * len(BLANK_LINE)
        if length_match
        else None
    )
