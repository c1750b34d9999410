"""Validate downloaded workbooks and load the sheet ranges listed in the manifest.

Workbooks are zip files, so they are distributed across Spark tasks by size and each task decompresses the sheets it
needs. A large download is split across several tasks, each of which scans the sheet and parses only its assigned rows.
This is the only step that runs in Python. Cells are returned as raw text, in blocks of rows that include their
headers, so header matching and reshaping need no further shuffle. A corrupt file is reported without failing the
other files.

Checks and loads read the ``downloads`` directory recursively. If it is not given, they read the archive of past
downloads.
"""

import hashlib
import io
import lzma
import pickle
import posixpath
import re
import sys
import zipfile
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cached_property, lru_cache, partial, reduce
from itertools import batched, count, groupby, islice
from tempfile import SpooledTemporaryFile
from typing import Any, BinaryIO
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerstar.functions.conversions import (
    RATIO_TYPE,
    cell_text,
    pushdown_barrier,
    period_end,
    sheet_date,
    to_number,
)
from ledgerstar.layout import (
    BANK_KEY,
    BANK_MAPPING,
    MONTHLY_AMOUNTS,
    MONTHLY_HEADERS,
    NATIONAL_SERIES_IDS,
    QUARTER,
    QUARTERLY_HEADERS,
    RAW_BANK_MONTHLY,
    RELEASE,
    SOURCE_MANIFEST,
    WORKBOOK_FILES,
    Release,
)
from ledgerstar.operators.checks import compare_rows
from ledgerstar.operators.mart import Mart
from ledgerstar.operators.publishing import (
    is_published,
    publish_table,
    read_table,
    create_scratch_folder,
    stored,
)
from ledgerstar.plans.facts import (
    MONTHLY_FACT,
    QUARTERLY_FACT,
    BankFact,
    load_bank_fact,
)
from ledgerstar.plans.warehouse import build_dimensions, build_unfinished
from ledgerstar.sources.downloads import deal_by_size, list_downloads, open_download

# A download directory, or a file listing with ``file_name`` (as in the manifest), ``size_bytes`` and ``path``.
Downloads = str | DataFrame | None

SERIES_KINDS = ["rates", "cpi_monthly", "cpi_quarterly", "cpi_detail"]
# Header of the date column in a series sheet.
SERIES_DATE_HEADER = "Series ID"

RANGE_PATTERN = r"\A([A-Z]{1,3})([1-9][0-9]{0,6}):([A-Z]{1,3})([1-9][0-9]{0,6})\z"
# Highest row number that a range can reference.
LAST_SHEET_ROW = 9_999_999

ROW_START = re.compile(rb'\s*<row\s(?:[^>]*?\s)?r="([0-9]{1,9})"[^>]*(?<!/)>')

# Downloads are split into one task per this many bytes, which take a few seconds to parse.
PART_BYTES = 2 << 20
XML_CHUNK_BYTES = 64 << 10
# Hashing is much faster than parsing, so it uses larger partitions.
DIGEST_PIECE_BYTES = 64 << 20
# Keep blocks small, because a Parquet reader holds a few thousand of them in memory at a time.
CELLS_PER_BLOCK = 2_000
BLOCKS_PER_BATCH = 256
# Blocks are buffered until their sheet has parsed successfully; above this size they spill to local disk.
SPOOL_BYTES = 8 << 20
# Shared string tables above that size also spill. They are then parsed one page at a time, with an LRU cache.
STRINGS_PER_PAGE = 16
CACHED_PAGES = 4096
# Broadcast threshold for joining the selected manifest entries to the archive.
MOST_BROADCAST_BYTES = 32 << 20
# Workbooks have no load timestamp, so deduplication keeps the last row per key in this order.
SHEET_ORDER = ["file_name", "sheet", "row_no"]
ARROW_BLOCKS = pa.schema(
    {
        "file_name": pa.string(),
        "sheet": pa.string(),
        "kind": pa.string(),
        "header_row": pa.int32(),
        "last_row": pa.int32(),
        "first_column": pa.int32(),
        "reason": pa.string(),
        "headers": pa.list_(pa.string()),
        "rows_before": pa.int32(),
        "rows": pa.list_(pa.list_(pa.string())),
    }
)
BLOCKS = from_arrow_schema(ARROW_BLOCKS)

# Exceptions raised by truncated, encrypted or otherwise corrupt archives and XML parts.
DAMAGE = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    expat.ExpatError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# Serialize this module's functions with the job, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Executor-side parsing: workbook bytes to blocks of cell text


def _read_relationships(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the relationship targets of ``part``, keyed by both relationship ID and the last segment of the type."""
    folder, name = posixpath.split(part)
    parts = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        target = posixpath.normpath(
            posixpath.join(folder, rel.attrib["Target"])
        ).lstrip("/")
        parts[rel.attrib["Id"]] = parts[posixpath.basename(rel.attrib["Type"])] = target
    return parts


def _stream_elements(
    chunks: Iterable[bytes], tag: str
) -> Iterator[ElementTree.Element]:
    parser = ElementTree.XMLPullParser()
    for chunk in chunks:
        parser.feed(chunk)
        for _, element in parser.read_events():
            if element.tag == tag:
                yield element
                element.clear()
    parser.close()


def _strip_unwanted_rows(
    chunks: Iterable[bytes], row_filter: Callable[[int], bool]
) -> Iterator[bytes]:
    """Strip the cells from sheet rows that fail ``row_filter``, which is much faster than parsing them.

    This is only an optimization. Rows that are unnumbered, span two chunks or follow a comment are left to the parser.
    """
    can_strip, last_byte = True, b""
    for chunk in chunks:
        can_strip = can_strip and b"<!" not in last_byte + chunk
        last_byte = chunk[-1:]
        *rows, remainder = chunk.split(b"</row>") if can_strip else [chunk]
        matches = map(ROW_START.match, rows)
        stripped = [
            match[0] if match and not row_filter(int(match[1])) else row
            for row, match in zip(rows, matches)
        ]
        yield b"</row>".join([*stripped, remainder])


def _join_text_runs(string: ElementTree.Element, namespace: str) -> str:
    """Return the text of a plain or rich text string, excluding phonetic runs."""
    return "".join(
        run.findtext(f"{namespace}t", "")
        for run in (string, *string.findall(f"{namespace}r"))
    )


def _build_paged_string_lookup(
    chunks: Iterable[bytes], namespace: str, spool: BinaryIO
) -> Callable[[int], str]:
    """Build a lookup by index for a shared string table too large to hold in memory or parse in every task.

    A single fast pass validates the XML, copies it to ``spool`` and records the byte offset of each page of strings.
    """
    scanner = expat.ParserCreate(namespace_separator="}")
    counter = count()
    page_offsets = array("q")
    string_tag = f"{namespace}si".removeprefix("{")

    def record_page_offset(tag: str, attributes: dict[str, str]) -> None:
        if tag == string_tag and next(counter) % STRINGS_PER_PAGE == 0:
            page_offsets.append(scanner.CurrentByteIndex)

    scanner.StartElementHandler = record_page_offset
    spool.seek(0)
    for chunk in chunks:
        scanner.Parse(chunk)
        spool.write(chunk)
    scanner.Parse(b"", True)
    page_offsets.append(spool.tell())
    spool.seek(0)
    # The bytes before the first string declare the encoding and namespaces for every page.
    xml_header = spool.read(page_offsets[0])
    valid_indices = range(next(counter))

    @lru_cache(CACHED_PAGES)
    def read_page(number: int) -> list[str]:
        spool.seek(page_offsets[number])
        strings = _stream_elements(
            [xml_header + spool.read(page_offsets[number + 1] - page_offsets[number])],
            f"{namespace}si",
        )
        return [
            _join_text_runs(string, namespace)
            for string in islice(strings, STRINGS_PER_PAGE)
        ]

    def get_string(number: int) -> str:
        page_no, index_in_page = divmod(valid_indices[number], STRINGS_PER_PAGE)
        return read_page(page_no)[index_in_page]

    return get_string


def column_number(letters: str) -> int:
    """Convert column letters to a column number, where ``A`` is 1."""
    number = 0
    for letter in letters:
        number = number * 26 + ord(letter) - ord("@")
    return number


class _Workbook:
    """An open workbook. Parts are read lazily, and each checksum is verified on read."""

    def __init__(self, file: BinaryIO, spool: BinaryIO, test_all_parts: bool):
        self.archive = zipfile.ZipFile(file)
        self.spool = spool
        if test_all_parts and self.archive.testzip():
            raise zipfile.BadZipFile("a part fails its checksum")
        book_part = _read_relationships(self.archive, "")["officeDocument"]
        root = ElementTree.fromstring(self.archive.read(book_part))
        parts = _read_relationships(self.archive, book_part)
        if not root.tag.endswith("workbook"):
            raise ValueError("the document is not a workbook")
        self.namespace = root.tag.removesuffix("workbook")

        self.sheet_parts = {}
        for sheet_element in root.iter(f"{self.namespace}sheet"):
            rel_id = next(
                (
                    value
                    for name, value in sheet_element.items()
                    if name.endswith("}id")
                ),
                None,
            )
            self.sheet_parts.setdefault(sheet_element.get("name"), parts.get(rel_id))
        self.strings_part = parts.get("sharedStrings")

    def chunks(self, part: str) -> Iterator[bytes]:
        with self.archive.open(part) as stream:
            yield from iter(partial(stream.read, XML_CHUNK_BYTES), b"")

    @cached_property
    def shared_string(self) -> Callable[[int], str]:
        """A function that looks up a shared string by index."""
        chunks = self.chunks(self.strings_part)
        namespace = self.namespace
        if self.archive.getinfo(self.strings_part).file_size > SPOOL_BYTES:
            return _build_paged_string_lookup(chunks, namespace, self.spool)
        return [
            _join_text_runs(string, namespace)
            for string in _stream_elements(chunks, f"{namespace}si")
        ].__getitem__

    def cells(
        self, sheet: str, row_filter: Callable[[int], bool] | None
    ) -> Iterator[tuple[int, int, str]]:
        """Yield the row, column and raw text of each non-empty cell. ``row_filter`` is applied on a best-effort basis.

        Declared sheet dimensions are often wrong, so they are ignored.
        """
        namespace = self.namespace
        row_no = 0
        chunks = self.chunks(self.sheet_parts[sheet])
        for row in _stream_elements(
            _strip_unwanted_rows(chunks, row_filter) if row_filter else chunks,
            f"{namespace}row",
        ):
            row_no = int(row.get("r", row_no + 1))
            column_no = 0
            for cell in row.findall(f"{namespace}c"):
                column_no = (
                    column_number(cell.get("r", "").rstrip("0123456789"))
                    or column_no + 1
                )
                text = cell.findtext(f"{namespace}v")
                if cell.get("t") == "s" and text:
                    text = self.shared_string(int(text))
                elif cell.get("t") == "inlineStr":
                    text = "".join(
                        _join_text_runs(string, namespace)
                        for string in cell.findall(f"{namespace}is")
                    )
                if text:
                    yield row_no, column_no, text


def _read_entry_blocks(
    workbook: _Workbook,
    entry: Mapping[str, Any],
    headers_only: bool,
    part: int,
    parts: int,
) -> Iterator[dict[str, Any]]:
    """Yield a manifest entry's range as blocks of rows, or a single block with the failure reason.

    Blocks are assigned to the ``parts`` round-robin, which balances the populated rows of an oversized range. An
    ``open_ended`` entry is read to the end of its sheet, and empty blocks other than the first are skipped.
    """
    top, bottom, left, right = (
        entry[bound]
        for bound in ("header_row", "last_row", "first_column", "last_column")
    )
    is_valid = top is not None and top <= bottom and left <= right
    open_ended = entry.get("open_ended")
    bottom = top if headers_only else LAST_SHEET_ROW if open_ended else bottom
    rows_per_block = CELLS_PER_BLOCK // (right - left + 1) + 1 if is_valid else 1

    def should_read_row(row: int) -> bool:
        return is_valid and (
            row == top
            or top < row <= bottom
            and (row - top - 1) // rows_per_block % parts == part
        )

    with SpooledTemporaryFile(SPOOL_BYTES) as spool:
        # The header row is block -1. A block has multiple spool offsets only if rows are stored out of order.
        reason, block_offsets = "NO_SHEET", defaultdict(list)
        if entry["sheet"] in workbook.sheet_parts:
            cells = workbook.cells(
                entry["sheet"], should_read_row if parts > 1 else None
            )
            in_range = (
                cell
                for cell in cells
                if is_valid and top <= cell[0] <= bottom and left <= cell[1] <= right
            )
            try:
                for block_no, block_cells in groupby(
                    in_range, lambda cell: (cell[0] - top - 1) // rows_per_block
                ):
                    block_offsets[block_no].append(spool.tell())
                    pickle.dump(list(block_cells), spool)
                reason = None if is_valid else "BAD_RANGE"
            except DAMAGE as error:
                # An OS-level error, such as a full disk, does not mean that the workbook is corrupt.
                if isinstance(error, OSError) and error.errno:
                    raise
                reason = "NOT_WORKBOOK"
        if reason:
            yield {**entry, "reason": reason, "rows_before": 0}
            return

        def read_block(number: int) -> dict[int, dict[int, str]]:
            cells_by_row = defaultdict(dict)
            for offset in block_offsets.get(number, []):
                spool.seek(offset)
                for row, column, text in pickle.load(spool):
                    cells_by_row[row][column] = text
            return cells_by_row

        headers = list(map(read_block(-1)[top].get, range(left, right + 1)))
        block_numbers = (
            sorted({0, *block_offsets} - {-1})
            if open_ended
            else range(max(bottom - top - 1, 0) // rows_per_block + 1)
        )
        for block_no in (number for number in block_numbers if number % parts == part):
            cells_by_row, first_row = (
                read_block(block_no),
                top + 1 + block_no * rows_per_block,
            )
            last_row = (
                max(cells_by_row, default=0)
                if open_ended
                else min(first_row + rows_per_block - 1, bottom)
            )
            # Omit trailing empty cells, so an oversized range adds almost no overhead.
            block = (
                cells_by_row.get(row, {}) for row in range(first_row, last_row + 1)
            )
            rows = [
                [cells.get(column) for column in range(left, max(cells, default=0) + 1)]
                for cells in block
            ]
            yield {
                **entry,
                "headers": headers,
                "rows_before": first_row - top - 1,
                "rows": rows,
            }


def read_file_blocks(
    file: Mapping[str, Any], verify_digests: bool, headers_only: bool
) -> Iterator[dict[str, Any]]:
    """Yield blocks for all entries of a file. It is opened once, and not unzipped if all fail the digest check."""
    entries = [{"file_name": file["file_name"], **entry} for entry in file["entries"]]
    if not file.get("path") and file.get("content") is None:
        yield from (
            {**entry, "reason": "NO_FILE", "rows_before": 0} for entry in entries
        )
        return

    stream = (
        open_download(file["path"]) if file.get("path") else io.BytesIO(file["content"])
    )
    with stream, SpooledTemporaryFile(SPOOL_BYTES) as spool:
        digest = (
            hashlib.file_digest(stream, "sha256").hexdigest()
            if verify_digests
            else None
        )
        workbook, is_corrupt = None, False
        for entry in entries:
            if verify_digests and entry["pin"] != digest:
                reason = "UNPINNED" if entry["pin"] is None else "CHANGED"
            else:
                if not workbook and not is_corrupt:
                    try:
                        workbook = _Workbook(stream, spool, test_all_parts=headers_only)
                    except DAMAGE:
                        is_corrupt = True
                reason = "NOT_WORKBOOK" if is_corrupt else None
            if reason:
                yield {**entry, "reason": reason, "rows_before": 0}
            else:
                yield from _read_entry_blocks(
                    workbook,
                    entry,
                    headers_only,
                    file.get("part", 0),
                    file.get("parts", 1),
                )


# Files and ranges as DataFrames


def workbook_files(
    spark: SparkSession, data_dir: str, downloads: Downloads
) -> DataFrame:
    """Return each ``file_name`` with its download ``path``, or its archived ``content`` if ``downloads`` is None."""
    if downloads is None:
        return spark.read.schema(WORKBOOK_FILES).parquet(
            f"{data_dir}/workbook_files.parquet"
        )
    return list_downloads(spark, downloads) if isinstance(downloads, str) else downloads


def read_ranges(
    files: DataFrame,
    manifest: DataFrame,
    verify_digests: bool = False,
    headers_only: bool = False,
    all_present: bool = False,
    part_bytes: int = PART_BYTES,
    open_ended: bool = False,
) -> DataFrame:
    """Read every distinct manifest entry into blocks of ``rows`` below the range's ``headers``.

    An entry that cannot be read gives a single block with a ``reason``: NO_FILE, NOT_WORKBOOK, NO_SHEET or
    BAD_RANGE. With ``verify_digests``, a file is not even unzipped unless it matches the entry's pinned digest, and
    the reason is UNPINNED or CHANGED. With ``headers_only``, every entry gives one block, without rows, and every part
    of its file is tested; otherwise only the parts that an entry needs are read. With ``open_ended``, reading goes on
    below the range to the end of the sheet, and empty rows may be left out.

    Downloads are matched by name and dealt out by size, and one of more than ``part_bytes`` is shared by several tasks.
    Archived files are matched where they are read, so their bytes are shuffled only if the manifest is too large to
    broadcast. A caller that knows the listed files to be ``all_present`` saves the look at their names.
    """
    bounds = []
    for group, bound in enumerate(
        ["first_column", "header_row", "last_column", "last_row"], start=1
    ):
        text = F.regexp_extract("cell_range", RANGE_PATTERN, group)
        # Column letters are base-26 digits starting at 1, so "@", which precedes "A", acts as zero padding.
        digits = [
            F.ascii(F.lpad(text, 3, "@").substr(position, 1)) - ord("@")
            for position in (1, 2, 3)
        ]
        number = (
            text.try_cast("int")
            if bound.endswith("_row")
            else (digits[0] * 26 + digits[1]) * 26 + digits[2]
        )
        bounds.append(number.alias(bound))
    entry = F.struct(
        "sheet",
        "kind",
        F.lower("sha256").alias("pin"),
        *bounds,
        F.lit(open_ended).alias("open_ended"),
    )
    entries_by_file = manifest.groupBy("file_name").agg(
        F.collect_set(entry).alias("entries")
    )

    entry_bytes = F.octet_length(F.concat_ws("", *manifest.columns)) + 100
    is_split = False
    if "path" in files.columns:
        total_bytes, max_bytes = (
            size or 0
            for size in files.agg(F.sum("size_bytes"), F.max("size_bytes")).first()
        )
        is_split = max_bytes > part_bytes and not headers_only
        listed_files = deal_by_size(
            entries_by_file.join(files, "file_name", "left"),
            total_bytes,
            part_bytes,
            is_split,
        )
    elif (manifest.agg(F.sum(entry_bytes)).first()[0] or 0) <= MOST_BROADCAST_BYTES:
        listed_files = files.join(F.broadcast(entries_by_file), "file_name")
        if not all_present:
            missing_files = entries_by_file.join(
                files.select("file_name"), "file_name", "left_anti"
            )
            listed_files = listed_files.unionByName(
                missing_files, allowMissingColumns=True
            )
    else:
        listed_files = entries_by_file.hint("shuffle_hash").join(
            files, "file_name", "left"
        )

    def parse_workbooks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_records = (
            batch.slice(row, 1).to_pylist()[0]
            for batch in batches
            for row in range(len(batch))
        )
        blocks = (
            block
            for file in file_records
            for block in read_file_blocks(file, verify_digests, headers_only)
        )
        for block_batch in batched(blocks, BLOCKS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(block_batch, ARROW_BLOCKS)

    if not is_split:
        return listed_files.mapInArrow(parse_workbooks, BLOCKS)

    # Corruption may be detected in only one split, but it invalidates that entry's blocks from all splits.
    blocks = stored(listed_files.mapInArrow(parse_workbooks, BLOCKS))
    entry_key = ["file_name", "sheet"]
    unreadable = stored(blocks.where(F.isnotnull("reason")).dropDuplicates(entry_key))
    return blocks.join(unreadable, entry_key, "left_anti").unionByName(unreadable)


def explode_range_rows(blocks: DataFrame) -> DataFrame:
    """Explode blocks into data rows, including empty ones, each with its sheet ``row_no`` and ``cells``."""
    rows = blocks.select("*", F.posexplode("rows").alias("row_offset", "cells"))
    row_no = F.col("header_row") + F.col("rows_before") + F.col("row_offset") + 1
    return rows.withColumn("row_no", row_no).drop("rows")


def extract_panel_rows(blocks: DataFrame, headers: Mapping[str, str]) -> DataFrame:
    """Extract one string column per entry in ``headers``, using the leftmost exact header match, or null if none."""
    # A missing header gets offset -1, which yields null for every row.
    offsets = {
        column: F.array_position("headers", header).cast("int") - 1
        for column, header in headers.items()
    }
    rows = explode_range_rows(blocks.select("*", pushdown_barrier(offsets)))
    return rows.select(
        "file_name",
        "sheet",
        "row_no",
        *[F.get("cells", column).alias(column) for column in headers],
    )


def series_cells(blocks: DataFrame) -> DataFrame:
    """Unpivot series sheets to one row per cell, excluding the date column and columns without a header."""
    date_offset = F.col("date_offset")
    offset = F.col("offset")
    with_offset = blocks.withColumn(
        "date_offset", F.array_position("headers", SERIES_DATE_HEADER).cast("int") - 1
    )
    cells = explode_range_rows(with_offset.where(date_offset >= 0)).select(
        "*", F.posexplode("headers").alias("offset", "series_id")
    )
    return cells.where(F.isnotnull("series_id") & (offset != date_offset)).select(
        "file_name",
        "sheet",
        "kind",
        "row_no",
        (F.col("first_column") + offset).alias("column_no"),
        "series_id",
        F.get("cells", date_offset).alias("period_raw"),
        F.get("cells", offset).alias("raw_value"),
    )


def _contains_named_series(kind: str, ids: Mapping[str, str]) -> Column:
    has_dates = F.array_position("headers", SERIES_DATE_HEADER) > 0
    return (
        (F.col("kind") == kind)
        & has_dates
        & F.arrays_overlap("headers", F.lit(list(ids.values())))
    )


def extract_named_series_rows(
    blocks: DataFrame, kind: str, ids: Mapping[str, str]
) -> DataFrame:
    """Build the raw national table for ``kind`` from every sheet of that kind containing any of the ``ids``."""
    columns = {"period_raw": SERIES_DATE_HEADER, **ids}
    return extract_panel_rows(
        blocks.where(_contains_named_series(kind, ids)), columns
    ).select(*columns)


# Pre-load validation


def source_fingerprints(
    spark: SparkSession, data_dir: str, downloads: Downloads = None
) -> DataFrame:
    """Verify downloads against their pinned digests, and report changed, missing and unlisted files.

    Files are hashed in the task that reads them; only the digests are shuffled.
    """
    files = workbook_files(spark, data_dir, downloads)
    manifest = spark.read.schema(SOURCE_MANIFEST).parquet(
        f"{data_dir}/source_manifest.parquet"
    )

    def hash_downloads(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests = [0] * len(batch), [
                hashlib.sha256() for _ in range(len(batch))
            ]
            for row, path in enumerate(batch["path"].to_pylist()):
                with open_download(path) as stream:
                    while chunk := stream.read(1 << 20):
                        sizes[row] += len(chunk)
                        digests[row].update(chunk)
            hex_digests = [digest.hexdigest() for digest in digests]
            yield pa.record_batch(
                {
                    "file_name": batch["file_name"],
                    "size_bytes": sizes,
                    "actual_sha256": hex_digests,
                }
            )

    if downloads is None:
        size = F.length("content").cast("bigint")
        actual = files.select(
            "file_name",
            size.alias("size_bytes"),
            F.sha2("content", 256).alias("actual_sha256"),
        )
    else:
        partitioned = deal_by_size(
            files,
            files.agg(F.sum("size_bytes")).first()[0] or 0,
            DIGEST_PIECE_BYTES,
            split=False,
        )
        actual = partitioned.mapInArrow(
            hash_downloads, "file_name string, size_bytes bigint, actual_sha256 string"
        )
    pinned_digest = F.lower("sha256")
    expected = manifest.groupBy("file_name").agg(
        F.count("*").alias("entries"),
        F.min(pinned_digest).alias("least_pin"),
        F.max(pinned_digest).alias("greatest_pin"),
    )
    digest = F.col("actual_sha256")
    status = (
        F.when(digest.isNull(), "MISSING")
        .when(F.isnull("entries"), "UNLISTED")
        .when(F.isnull("least_pin"), "UNPINNED")
        .when(
            (F.col("least_pin") == digest) & (F.col("greatest_pin") == digest), "MATCH"
        )
        .otherwise("CHANGED")
    )
    return actual.join(expected, "file_name", "full").select(
        "file_name", "size_bytes", digest, status.alias("status")
    )


def workbook_schema_gate(
    spark: SparkSession, data_dir: str, downloads: Downloads = None
) -> DataFrame:
    """Validate the layout and headers of every listed sheet before it is loaded.

    A sheet fails if it lacks a header required for its kind, or has an empty or duplicate header. Extra and reordered
    columns are allowed, because loads resolve columns by name.
    """
    files = workbook_files(spark, data_dir, downloads)
    manifest = spark.read.schema(SOURCE_MANIFEST).parquet(
        f"{data_dir}/source_manifest.parquet"
    )

    entries = read_ranges(files, manifest, headers_only=True)
    kind, headers = F.col("kind"), F.col("headers")
    required_headers = (
        F.when(kind == "bank_monthly", F.lit(list(MONTHLY_HEADERS.values())))
        .when(kind == "bank_quarterly", F.lit(list(QUARTERLY_HEADERS.values())))
        .otherwise(F.lit([SERIES_DATE_HEADER]))
    )
    n_missing = F.array_size(F.array_except(required_headers, headers))
    headers_valid = F.array_size(
        F.array_distinct(F.array_compact(headers))
    ) == F.array_size(headers)
    return entries.select(
        "file_name",
        "sheet",
        F.array_size(headers).alias("column_count"),
        F.when(headers.isNotNull(), F.col("last_row") - F.col("header_row")).alias(
            "data_rows"
        ),
        F.get(headers, 0).alias("first_header"),
        n_missing.alias("missing_headers"),
        F.coalesce(
            "reason",
            F.when((n_missing == 0) & headers_valid, "PASS").otherwise("BAD_HEADER"),
        ).alias("status"),
    )


def pinned_range_audit(
    spark: SparkSession, data_dir: str, downloads: Downloads = None
) -> DataFrame:
    """Find sheets with data below their manifest range, which every load would silently drop.

    Within the range's columns, a row with multiple non-empty cells counts as data, and a row with one as a note, such
    as a footer. An entry is OUTGROWN if it has data below its range; ``last_data_row`` is then where the range must
    end. ``empty_rows`` counts only rows within the range. For an unreadable entry, ``status`` is the failure reason.
    """
    files = workbook_files(spark, data_dir, downloads)
    manifest = spark.read.schema(SOURCE_MANIFEST).parquet(
        f"{data_dir}/source_manifest.parquet"
    )

    blocks = read_ranges(files, manifest, open_ended=True)
    rows = blocks.select("*", F.posexplode_outer("rows").alias("row_offset", "cells"))
    row_no = F.col("header_row") + F.col("rows_before") + F.col("row_offset") + 1
    n_populated = F.array_size(F.array_compact("cells"))
    is_below_range = row_no > F.col("last_row")
    metrics = {
        "empty_rows": F.max(F.col("last_row") - F.col("header_row"))
        - F.count_if(~is_below_range & (n_populated > 0)),
        "data_rows_below": F.count_if(is_below_range & (n_populated > 1)),
        "note_rows_below": F.count_if(is_below_range & (n_populated == 1)),
        "last_data_row": F.max(F.when(n_populated > 1, row_no)),
    }
    status = F.coalesce(
        F.max("reason"),
        F.when(metrics["data_rows_below"] > 0, "OUTGROWN").otherwise("PASS"),
    )
    return rows.groupBy("file_name", "sheet").agg(
        F.max("last_row").alias("last_listed_row"),
        *[
            F.when(F.max("reason").isNull(), metric).alias(name)
            for name, metric in metrics.items()
        ],
        status.alias("status"),
    )


# Load jobs


def load_monthly_workbooks(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    downloads: Downloads = None,
) -> DataFrame:
    """Load the listed range of every monthly balance workbook into one raw text table.

    Unreadable entries are written to the table's quarantine with their failure reason.
    """
    files = workbook_files(spark, data_dir, downloads)
    manifest = spark.read.schema(SOURCE_MANIFEST).parquet(
        f"{data_dir}/source_manifest.parquet"
    )

    # Both the table and its quarantine derive from the blocks, so materialize them to avoid unzipping twice.
    scratch_dir = create_scratch_folder(spark)
    read_ranges(files, manifest.where(F.col("kind") == "bank_monthly")).write.parquet(
        f"{scratch_dir}/blocks"
    )
    blocks = spark.read.schema(BLOCKS).parquet(f"{scratch_dir}/blocks")

    unreadable = blocks.where(F.isnotnull("reason")).select(
        "file_name", "sheet", "reason"
    )
    path = f"{warehouse or scratch_dir}/raw/bank_monthly"
    return publish_table(
        extract_panel_rows(blocks, MONTHLY_HEADERS), path, rejected=unreadable
    )


def load_quarterly_workbooks(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    downloads: Downloads = None,
) -> DataFrame:
    """Load the listed range of every quarterly capital and liquidity workbook into one raw text table.

    Columns are resolved by header, so the source may reorder them; a column whose header is missing loads as null.
    """
    files = workbook_files(spark, data_dir, downloads)
    manifest = spark.read.schema(SOURCE_MANIFEST).parquet(
        f"{data_dir}/source_manifest.parquet"
    )

    scratch_dir = create_scratch_folder(spark)
    read_ranges(files, manifest.where(F.col("kind") == "bank_quarterly")).write.parquet(
        f"{scratch_dir}/blocks"
    )
    blocks = spark.read.schema(BLOCKS).parquet(f"{scratch_dir}/blocks")

    unreadable = blocks.where(F.isnotnull("reason")).select(
        "file_name", "sheet", "reason"
    )
    path = f"{warehouse or scratch_dir}/raw/bank_quarterly"
    return publish_table(
        extract_panel_rows(blocks, QUARTERLY_HEADERS), path, rejected=unreadable
    )


def load_series_workbooks(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    downloads: Downloads = None,
) -> DataFrame:
    """Load the rate and price workbooks into one raw text table with a row per cell, since their columns differ.

    Each row holds the cell's sheet position, series ID, raw date and raw value. Empty cells are retained to record
    missing observations.
    """
    files = workbook_files(spark, data_dir, downloads)
    manifest = spark.read.schema(SOURCE_MANIFEST).parquet(
        f"{data_dir}/source_manifest.parquet"
    )

    scratch_dir = create_scratch_folder(spark)
    read_ranges(files, manifest.where(F.col("kind").isin(SERIES_KINDS))).write.parquet(
        f"{scratch_dir}/blocks"
    )
    blocks = spark.read.schema(BLOCKS).parquet(f"{scratch_dir}/blocks")

    unreadable = blocks.where(F.isnotnull("reason")).select(
        "file_name", "sheet", "reason"
    )
    path = f"{warehouse or scratch_dir}/raw/series_cells"
    return publish_table(series_cells(blocks), path, rejected=unreadable)


def workbooks_to_raw_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    downloads: Downloads = None,
    series: Mapping[str, Mapping[str, str]] = NATIONAL_SERIES_IDS,
) -> DataFrame:
    """Load all six kinds of pinned workbook into the raw tables that staging reads, and report each entry's status.

    Afterwards ``<warehouse>/raw`` is a data directory from which the whole model can be rebuilt. Bank rows get the
    load timestamp and a row ID ordered by file, sheet and row. Every rate and price column is stored in
    ``raw_series_cells``. ``series`` maps each kind and raw column to the series ID used in the national tables.

    Returns one row per manifest entry, with its ``status``: LOADED; NO_NATIONAL_SERIES if it is stored as cells
    only; NO_DATE_COLUMN; or the reason it failed verification or could not be read. A rerun on the same
    ``warehouse`` skips completed tables.
    """
    files = workbook_files(spark, data_dir, downloads)
    manifest = spark.read.schema(SOURCE_MANIFEST).parquet(
        f"{data_dir}/source_manifest.parquet"
    )
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )
    warehouse, kind = warehouse or create_scratch_folder(spark), F.col("kind")

    if not is_published(spark, f"{warehouse}/landing/whole_sheets"):
        # The listed range of a category sheet starts at its series IDs, but the rows above hold series metadata.
        from_first_row = F.regexp_replace("cell_range", "(?<=[A-Z])[1-9][0-9]*:", "1:")
        cell_range = F.when(kind == "cpi_detail", from_first_row).otherwise(
            F.col("cell_range")
        )
        ranges = manifest.withColumn("cell_range", cell_range)
        publish_table(
            read_ranges(files, ranges, verify_digests=True),
            f"{warehouse}/landing/whole_sheets",
        )
    blocks = read_table(spark, f"{warehouse}/landing/whole_sheets", BLOCKS)

    is_series = kind.isin(*NATIONAL_SERIES_IDS)
    tables = {
        "bank_mapping": mapping,
        "raw_series_cells": series_cells(blocks.where(is_series)),
    }
    for panel, headers in [
        ("bank_monthly", MONTHLY_HEADERS),
        ("bank_quarterly", QUARTERLY_HEADERS),
    ]:
        sorted_rows = extract_panel_rows(blocks.where(kind == panel), headers).orderBy(
            *SHEET_ORDER
        )
        tables[f"raw_{panel}"] = sorted_rows.select(
            F.monotonically_increasing_id().alias("row_id"),
            F.col("file_name").alias("source_file"),
            F.current_timestamp().alias("loaded_at"),
            *headers,
        )
    has_dates = F.array_position("headers", SERIES_DATE_HEADER) > 0
    is_national = F.lit(False)
    for source, default_ids in NATIONAL_SERIES_IDS.items():
        ids = {**default_ids, **series.get(source, {})}
        tables[f"raw_{source}"] = extract_named_series_rows(blocks, source, ids)
        is_national |= _contains_named_series(source, ids)

    sheets = blocks.where((kind == "cpi_detail") & F.isnull("reason"))
    sheets = sheets.withColumn(
        "workbook", F.regexp_replace("file_name", r"\.xlsx\z", "")
    )
    first_rows = sheets.where(F.col("rows_before") == 0).select(
        "workbook", "sheet", "header_row", "headers"
    )
    tables["raw_cpi_detail"] = (
        explode_range_rows(sheets)
        .select("workbook", "sheet", "row_no", "cells")
        .union(first_rows)
    )

    status = (
        F.when(F.isnotnull("reason"), F.col("reason"))
        .when(
            is_national | kind.isin("bank_monthly", "bank_quarterly", "cpi_detail"),
            "LOADED",
        )
        .when(~is_series, "UNKNOWN_KIND")
        .when(has_dates, "NO_NATIONAL_SERIES")
        .otherwise("NO_DATE_COLUMN")
    )
    data_rows = F.when(F.isnull("reason"), F.col("last_row") - F.col("header_row"))
    entries = blocks.where(F.col("rows_before") == 0).select(
        "file_name",
        "sheet",
        "kind",
        data_rows.alias("data_rows"),
        status.alias("status"),
    )
    outputs = {f"raw/{name}.parquet": df for name, df in tables.items()} | {
        "reports/loaded_entries": entries
    }
    # Jobs read a data directory as plain Parquet, so its tables are published by rename on every file system.
    builders = {
        path: partial(publish_table, df, f"{warehouse}/{path}", by_rename=True)
        for path, df in outputs.items()
    }
    build_unfinished(spark, warehouse, builders)
    return read_table(spark, f"{warehouse}/reports/loaded_entries")


def _build_fact_from_raw(
    spec: BankFact,
    raw: DataFrame,
    mapping: DataFrame,
    staging_path: str,
    fact_path: str,
) -> None:
    """Stage raw panel workbook rows and build their fact table, skipping either table if already published."""
    spark = raw.sparkSession
    if not is_published(spark, staging_path):
        audit_cols = {
            "source_file": F.col("file_name"),
            "loaded_at": F.current_timestamp(),
            "row_id": F.col("row_no").cast("bigint"),
        }
        publish_table(
            spec.type_rows(raw.withColumns(audit_cols), mapping.distinct()).judged,
            staging_path,
            judged=True,
        )
    if not is_published(spark, fact_path):
        load_bank_fact(
            spec,
            read_table(spark, staging_path).withColumn("copies", F.lit(1)),
            fact_path,
            SHEET_ORDER,
        )


def workbooks_to_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    downloads: Downloads = None,
) -> DataFrame:
    """Build a validated bank fact table from the downloaded monthly workbooks that match their pinned digest.

    The raw, staging and fact tables are all named ``verified_bank_monthly``, and each quarantines its rejected files
    or rows. Workbooks have no load timestamp, so deduplication keeps the last record by file name, sheet and row. A
    rerun on the same ``warehouse`` resumes after the last completed table, so no file is loaded twice.
    """
    manifest = spark.read.schema(SOURCE_MANIFEST).parquet(
        f"{data_dir}/source_manifest.parquet"
    )
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )
    scratch_dir = create_scratch_folder(spark)
    raw_path, staging_path, fact_path = (
        f"{warehouse or scratch_dir}/{layer}/verified_bank_monthly"
        for layer in ["raw", "staging", "mart"]
    )

    if not is_published(spark, raw_path):
        files = workbook_files(spark, data_dir, downloads)
        entries = manifest.where(F.col("kind") == "bank_monthly")
        read_ranges(files, entries, verify_digests=True).write.parquet(
            f"{scratch_dir}/blocks"
        )
        blocks = spark.read.schema(BLOCKS).parquet(f"{scratch_dir}/blocks")
        rejected = blocks.where(F.isnotnull("reason")).select(
            "file_name", "sheet", "reason"
        )
        publish_table(
            extract_panel_rows(blocks, MONTHLY_HEADERS), raw_path, rejected=rejected
        )

    _build_fact_from_raw(
        MONTHLY_FACT, read_table(spark, raw_path), mapping, staging_path, fact_path
    )
    return read_table(spark, fact_path).select(*BANK_KEY, "file_name", *MONTHLY_AMOUNTS)


def _build_quarter_aggregates(
    day: Column, number: Column
) -> tuple[dict[str, Column], Column]:
    """Return four completeness counts for a series and quarter, and a mean that is null unless all equal three."""
    counts = {
        "source_rows": F.count("*"),
        # Count distinct months with a bitmask to avoid a second shuffle.
        "distinct_months": F.bit_count(
            F.bit_or(F.pow(F.lit(2), F.month(day)).cast("int"))
        ).cast("bigint"),
        "month_end_rows": F.count_if(day == F.last_day(day)),
        "numeric_rows": F.count(number),
    }
    is_complete = (F.least(*counts.values()) == 3) & (F.greatest(*counts.values()) == 3)
    return counts, F.when(is_complete, F.avg(number)).cast(RATIO_TYPE)


def load_pinned_downloads(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    downloads: Downloads,
    release: Release,
) -> DataFrame:
    """Store the pinned downloads as raw text, build both dimensions and bank facts, and return the parsed blocks.

    Completed tables in ``warehouse`` are skipped. Rejected files and entries go to ``reports/refused_entries``.
    """
    manifest = spark.read.schema(SOURCE_MANIFEST).parquet(
        f"{data_dir}/source_manifest.parquet"
    )
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )
    kind = F.col("kind")

    if not is_published(spark, f"{warehouse}/landing/listed_ranges"):
        files = workbook_files(spark, data_dir, downloads)
        unlisted = files.select("file_name", F.lit("UNLISTED").alias("reason")).join(
            manifest, "file_name", "left_anti"
        )
        ranges = read_ranges(files, manifest, verify_digests=True).unionByName(
            unlisted, allowMissingColumns=True
        )
        publish_table(ranges, f"{warehouse}/landing/listed_ranges")
    blocks = read_table(spark, f"{warehouse}/landing/listed_ranges", BLOCKS)

    reject_reason = F.when(
        ~kind.isin("bank_monthly", "bank_quarterly", *SERIES_KINDS), "UNKNOWN_KIND"
    ).when(
        kind.isin(SERIES_KINDS)
        & (F.array_position("headers", SERIES_DATE_HEADER) == 0),
        "NO_DATE_COLUMN",
    )
    rejected = blocks.select(
        "file_name", "sheet", F.coalesce("reason", reject_reason).alias("reason")
    )
    outputs = {
        "raw/pinned_bank_monthly": extract_panel_rows(
            blocks.where(kind == "bank_monthly"), MONTHLY_HEADERS
        ),
        "raw/pinned_bank_quarterly": extract_panel_rows(
            blocks.where(kind == "bank_quarterly"), QUARTERLY_HEADERS
        ),
        "raw/pinned_series_cells": series_cells(blocks.where(kind.isin(SERIES_KINDS))),
        "reports/refused_entries": rejected.dropna(subset="reason").distinct(),
    }
    builders = {
        path: partial(publish_table, df, f"{warehouse}/{path}")
        for path, df in outputs.items()
    }
    build_unfinished(spark, warehouse, builders)

    def build_bank_fact(spec: BankFact, grain: str) -> None:
        raw = read_table(spark, f"{warehouse}/raw/pinned_bank_{grain}")
        staging_path = f"{warehouse}/staging/stage_bank_{grain}"
        fact_path = f"{warehouse}/mart/{spec.name}"
        _build_fact_from_raw(spec, raw, mapping, staging_path, fact_path)

    builders = {
        "fact_bank_monthly": partial(build_bank_fact, MONTHLY_FACT, "monthly"),
        "fact_bank_quarterly": partial(build_bank_fact, QUARTERLY_FACT, "quarterly"),
    }
    build_dimensions(spark, mapping, warehouse, release)
    build_unfinished(spark, f"{warehouse}/mart", builders)
    return blocks


def rebuild_from_downloads(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    downloads: Downloads = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Rebuild the dimensions, both bank facts and long-format macro facts for all series from the pinned downloads.

    Returns the macro facts: one row per rate or headline price column and per date in the bank fact of the same
    ``grain``. The value is the series' only observation on that date or, for quarterly rates, the mean of a complete
    quarter; otherwise it is null. Rejected files and entries are listed in ``reports/refused_entries``, and rejected
    rows and cells are quarantined. Each file is extracted once, into ``landing``; a rerun on the same ``warehouse``
    reuses that and every other completed table.
    """
    warehouse, kind, day = (
        warehouse or create_scratch_folder(spark),
        F.col("kind"),
        F.col("report_date"),
    )
    load_pinned_downloads(spark, data_dir, warehouse, downloads, release)

    def stage_series_cells() -> None:
        # An invalid number is quarantined but also staged as null, because it still counts as a record for its date.
        parsed_date = F.when(kind == "rates", sheet_date("period_raw")).otherwise(
            F.last_day(sheet_date("period_raw"))
        )
        cells = read_table(spark, f"{warehouse}/raw/pinned_series_cells")
        cells = cells.select(
            "*",
            pushdown_barrier(
                {"report_date": parsed_date, "value": to_number("raw_value")}
            ),
        )
        is_bad_number = F.isnull("value") & cell_text("raw_value").isNotNull()
        rejected = cells.withColumn(
            "reason",
            F.when(day.isNull(), "INVALID_DATE").when(is_bad_number, "BAD_NUMBER"),
        )
        staged = cells.where(day.isNotNull()).drop("period_raw", "raw_value")
        publish_table(
            staged,
            f"{warehouse}/staging/stage_series_cells",
            rejected=rejected.dropna(subset="reason"),
        )

    build_unfinished(
        spark, f"{warehouse}/staging", {"stage_series_cells": stage_series_cells}
    )

    def build_macro_fact(spec: BankFact, grain: str) -> None:
        series_key = ["file_name", "sheet", "column_no"]
        matches_grain = kind.isin("rates", f"cpi_{grain}")
        is_averaged = (kind == "rates") & (spec.grain == QUARTER)
        _, quarter_mean = _build_quarter_aggregates(day, F.col("value"))
        values = (
            read_table(spark, f"{warehouse}/staging/stage_series_cells")
            .where(matches_grain)
            .groupBy(
                *series_key,
                kind,
                F.when(is_averaged, period_end(day, QUARTER))
                .otherwise(day)
                .alias("period"),
            )
            .agg(
                F.when(is_averaged, quarter_mean)
                .when(F.count("*") == 1, F.max("value"))
                .alias("value")
            )
            .select(*series_key, F.col("period").alias("report_date"), "value")
        )
        # There are fewer than 100,000 valid period-end dates, so the bank fact's dates fit in a single array.
        bank_dates = (
            Mart(spark, warehouse)
            .fact(spec.name)
            .groupBy(day)
            .agg(F.count("*").alias("bank_count"))
        )
        aligned = (
            read_table(spark, f"{warehouse}/raw/pinned_series_cells")
            .where(matches_grain)
            .select(*series_key, "kind", "series_id")
            .distinct()
            .withColumn(
                "dates",
                bank_dates.agg(F.collect_list(F.struct(*bank_dates.columns))).scalar(),
            )
            .select(*series_key, "kind", "series_id", F.inline("dates"))
            .join(values, [*series_key, "report_date"], "left")
            .select(
                F.lit(grain).alias("grain"),
                *series_key,
                day,
                "kind",
                "series_id",
                "bank_count",
                "value",
            )
        )
        publish_table(
            aligned,
            f"{warehouse}/mart/fact_series_{grain}",
            key=[*series_key, "report_date"],
        )

    builders = {
        "mart/fact_series_monthly": partial(build_macro_fact, MONTHLY_FACT, "monthly"),
        "mart/fact_series_quarterly": partial(
            build_macro_fact, QUARTERLY_FACT, "quarterly"
        ),
    }
    build_unfinished(spark, warehouse, builders)
    return reduce(
        DataFrame.unionByName,
        [read_table(spark, f"{warehouse}/{table}") for table in builders],
    )


# Reprocessing archived workbooks


def reconcile_monthly_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-read the archived monthly workbooks and compare every field with the stored raw table, in both directions.

    Returns one row per readable file, which passes if both sides have the same rows, including duplicate counts. This
    confirms that the raw table can be rebuilt from the archive.
    """
    files = spark.read.schema(WORKBOOK_FILES).parquet(
        f"{data_dir}/workbook_files.parquet"
    )
    manifest = spark.read.schema(SOURCE_MANIFEST).parquet(
        f"{data_dir}/source_manifest.parquet"
    )
    raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
        f"{data_dir}/raw_bank_monthly.parquet"
    )

    # Both the rows and the list of readable files derive from the blocks, so materialize them to avoid parsing twice.
    scratch_dir = create_scratch_folder(spark)
    read_ranges(files, manifest.where(F.col("kind") == "bank_monthly")).write.parquet(
        f"{scratch_dir}/blocks"
    )
    blocks = (
        spark.read.schema(BLOCKS)
        .parquet(f"{scratch_dir}/blocks")
        .where(F.isnull("reason"))
    )

    readable = blocks.select("file_name")
    target = raw.select(F.col("source_file").alias("file_name"), *MONTHLY_HEADERS)
    comparison = compare_rows(
        extract_panel_rows(blocks, MONTHLY_HEADERS),
        target.join(readable, "file_name", "left_semi"),
    )
    differences = (
        comparison.unionByName(readable, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.sum("source_rows").alias("workbook_rows"),
            F.sum("target_rows").alias("stored_rows"),
            F.sum("only_in_source").alias("only_in_workbook"),
            F.sum("only_in_target").alias("only_in_stored"),
        )
        .fillna(0)
    )
    is_identical = F.greatest("only_in_workbook", "only_in_stored") == 0
    return differences.withColumn(
        "status", F.when(is_identical, "PASS").otherwise("FAIL")
    )


def compute_complete_quarter_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate every monthly series in the archived rate workbooks to quarterly means.

    A quarter is averaged only if it has exactly one numeric value on each of its three month ends. The accompanying
    counts explain why a mean is null.
    """
    files = spark.read.schema(WORKBOOK_FILES).parquet(
        f"{data_dir}/workbook_files.parquet"
    )
    manifest = spark.read.schema(SOURCE_MANIFEST).parquet(
        f"{data_dir}/source_manifest.parquet"
    )

    day = F.col("report_date")
    cells = series_cells(read_ranges(files, manifest.where(F.col("kind") == "rates")))
    typed = cells.select(
        "*",
        pushdown_barrier(
            {"report_date": sheet_date("period_raw"), "number": to_number("raw_value")}
        ),
    )
    counts, mean = _build_quarter_aggregates(day, F.col("number"))
    return (
        typed.where(day.isNotNull())
        .groupBy(
            "file_name",
            "sheet",
            "series_id",
            period_end(day, QUARTER).alias("quarter_end"),
        )
        .agg(
            *[count.alias(name) for name, count in counts.items()],
            mean.alias("mean_value"),
        )
    )
