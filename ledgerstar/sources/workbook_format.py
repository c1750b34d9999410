"""The ``workbook`` data source: reads one cell range of one sheet from a file, or recursively from a directory.

It needs no manifest, which makes it useful for exploring new downloads from Python or SQL::

    spark.dataSource.register(WorkbookSource)
    spark.read.format("workbook").options(sheet="Balances", range="A2:M").load("hdfs:///downloads")

A path without a scheme is treated as a locally mounted path. The first row of the range is the header row, and every
cell is returned as the raw text stored in the file. Options:

=================  ====================================================================================================
``sheet``          exact sheet name
``range``          bounded (``A2:M40``, includes empty rows) or open-ended (``A2:M``, all non-empty rows to the end)
``pathGlobFilter`` read only files whose base name matches this glob, e.g. ``*.xlsx``
``mode``           on an unreadable file, ``FAILFAST`` raises and ``PERMISSIVE`` emits one row with ``_problem`` set
``partBytes``      files larger than this are split across tasks
``minPartitions``  minimum number of partitions, provided there are enough files and splits
=================  ====================================================================================================

Like Spark's built-in file sources, it plans partitions from a listing of file names and sizes on the driver. Load jobs
must handle any number of files, each with its own range, so they use ``workbooks.read_ranges`` instead. Both share the
same file reader.
"""

import heapq
import posixpath
import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from fnmatch import fnmatchcase
from itertools import batched
from math import ceil
from typing import Any, NamedTuple
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ledgerstar.operators.publishing import qualify_path
from ledgerstar.sources.downloads import MOST_PARTS, PIECES_PER_TASK, walk_downloads
from ledgerstar.sources.workbooks import (
    LAST_SHEET_ROW,
    PART_BYTES,
    column_number,
    read_file_blocks,
)

CELL_RANGE_PATTERN = re.compile(
    r"([A-Z]{1,3})([1-9][0-9]{0,6}):([A-Z]{1,3})([1-9][0-9]{0,6})?"
)
# Each row's source file and row number, plus the error reason if the file could not be read.
METADATA_COLUMNS = {
    "_file_name": StringType(),
    "_row_no": IntegerType(),
    "_problem": StringType(),
}
# Estimated cost of opening a workbook, as the number of bytes that could be parsed in the same time.
OPEN_COST_BYTES = 4 << 10
CELLS_PER_BATCH = 200_000

# Pickle this module by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class UnreadableWorkbookError(Exception):
    """Raised when a file is not a valid workbook or is missing the requested sheet."""


class FileSplit(NamedTuple):
    """One of a file's ``parts`` splits, with its estimated read cost in bytes."""

    cost: float
    file_name: str
    path: str
    part: int
    parts: int


@dataclass
class WorkbookPartition(InputPartition):
    """The file splits read by a single task."""

    pieces: list[FileSplit] = field(default_factory=list)


def read_workbooks(
    spark: SparkSession,
    path: str,
    sheet: str,
    cell_range: str,
    headers: Sequence[str] | None = None,
    **options: object,
) -> DataFrame:
    """Register the data source and read ``path``, resolving it against Spark's default file system if it has no scheme.

    Columns come from ``headers`` if given, otherwise they are inferred from the first readable workbook.
    """
    spark.dataSource.register(WorkbookSource)
    options = {"minPartitions": spark.sparkContext.defaultParallelism, **options}
    reader = spark.read.format(WorkbookSource.name()).options(
        sheet=sheet, range=cell_range, **options
    )
    return (
        reader if headers is None else reader.schema(_schema_from_headers(headers))
    ).load(qualify_path(spark, path))


def plan_partitions(
    files: Iterable[tuple[str, str, int]],
    part_bytes: int,
    min_partitions: int,
    split: bool,
) -> list[WorkbookPartition]:
    """Pack ``(name, path, size)`` files into balanced partitions, splitting large files if ``split`` is true.

    Splits are assigned greedily, largest first, to the least-loaded partition. Empty input yields one empty partition.
    """
    file_splits = []
    for file_name, path, size in files:
        num_parts = min(max(ceil(size / part_bytes), 1), MOST_PARTS) if split else 1
        file_splits += [
            FileSplit(size / num_parts + OPEN_COST_BYTES, file_name, path, i, num_parts)
            for i in range(num_parts)
        ]
    target_count = max(
        min_partitions,
        ceil(sum(s.cost for s in file_splits) / part_bytes / PIECES_PER_TASK),
    )
    partitions = [
        WorkbookPartition() for _ in range(max(min(target_count, len(file_splits)), 1))
    ]
    cost_heap = [(0.0, index) for index in range(len(partitions))]
    for file_split in sorted(file_splits, reverse=True):
        partition_cost, index = cost_heap[0]
        partitions[index].pieces.append(file_split)
        heapq.heapreplace(cost_heap, (partition_cost + file_split.cost, index))
    return partitions


class WorkbookSource(DataSource):
    """Workbook data source. The default schema is ``METADATA_COLUMNS`` plus the first readable workbook's headers.

    An explicit schema may contain any headers, as strings, and any metadata columns. In each file, a column maps to the
    leftmost exact header match, or null if there is none, so upstream producers can reorder and add columns.
    """

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def schema(self) -> StructType:
        reader = _WorkbookReader(self.options, StructType())
        for file_name, path, _ in sorted(reader.files()):
            for block in reader.blocks(
                FileSplit(0, file_name, path, 0, 1), headers_only=True
            ):
                if not block.get("reason"):
                    return _schema_from_headers(block["headers"])
        raise UnreadableWorkbookError(
            f"no workbook in {reader.path} has the sheet {reader.entry['sheet']!r}; give a schema"
        )

    def reader(self, schema: StructType) -> DataSourceReader:
        for column in schema:
            if column.dataType != (
                expected_type := METADATA_COLUMNS.get(column.name, StringType())
            ):
                raise TypeError(
                    f"the column {column.name!r} must be a {expected_type.simpleString()}"
                )
        return _WorkbookReader(self.options, schema)


class _WorkbookReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: StructType):
        if missing := [
            name for name in ("path", "sheet", "range") if name not in options
        ]:
            raise ValueError(f"reading workbooks needs the options {missing}")
        path, self.columns = options["path"], schema
        self.path = path if urlparse(path).scheme else f"file:{posixpath.abspath(path)}"
        self.entry = {"sheet": options["sheet"], **_parse_cell_range(options["range"])}
        self.pattern = options.get("pathGlobFilter", "*")
        self.mode = options.get("mode", "FAILFAST").upper()
        self.part_bytes = int(options.get("partBytes", PART_BYTES))
        self.least = int(options.get("minPartitions", 8))
        if self.mode not in ("FAILFAST", "PERMISSIVE"):
            raise ValueError(
                f"the mode must be FAILFAST or PERMISSIVE, not {self.mode}"
            )
        if (
            self.mode == "PERMISSIVE"
            and schema.names
            and "_problem" not in schema.names
        ):
            raise ValueError(
                "without a column _problem, the files that cannot be read would go unnoticed"
            )

    def files(self) -> Iterator[tuple[str, str, int]]:
        return (
            file
            for file in walk_downloads(self.path)
            if fnmatchcase(posixpath.basename(file[0]), self.pattern)
        )

    def partitions(self) -> list[WorkbookPartition]:
        # Don't split files in PERMISSIVE mode: if one split is corrupt, rows from the others cannot be retracted.
        return plan_partitions(
            self.files(), self.part_bytes, self.least, split=self.mode == "FAILFAST"
        )

    def blocks(
        self, file_split: FileSplit, headers_only: bool = False
    ) -> Iterator[dict[str, Any]]:
        return read_file_blocks(
            {**file_split._asdict(), "entries": [self.entry]}, False, headers_only
        )

    def read(self, partition: WorkbookPartition) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(self.columns)
        rows = (
            row
            for file_split in partition.pieces
            for block in self.blocks(file_split)
            for row in self._rows(block)
        )
        for batch in batched(rows, CELLS_PER_BATCH // len(schema) + 1):
            yield pa.record_batch(
                list(map(pa.array, zip(*batch), schema.types)), schema=schema
            )

    def _rows(self, block: Mapping[str, Any]) -> Iterator[list]:
        names = self.columns.names
        metadata = {"_file_name": block["file_name"], "_problem": block.get("reason")}
        if metadata["_problem"]:
            if self.mode == "FAILFAST":
                raise UnreadableWorkbookError(
                    f"{block['file_name']}, sheet {block['sheet']!r}: {block['reason']}"
                )
            yield list(map(metadata.get, names))
            return
        headers = [
            None if header in METADATA_COLUMNS else header
            for header in block["headers"]
        ]
        offsets = [
            headers.index(name) if name in headers else len(headers) for name in names
        ]
        for row_no, cells in enumerate(
            block["rows"], start=block["header_row"] + block["rows_before"] + 1
        ):
            if cells or not block["open_ended"]:
                metadata["_row_no"] = row_no
                yield [
                    cells[offset] if offset < len(cells) else metadata.get(name)
                    for name, offset in zip(names, offsets)
                ]


def _parse_cell_range(cell_range: str) -> dict[str, int | bool]:
    if match := CELL_RANGE_PATTERN.fullmatch(cell_range):
        left = column_number(match[1])
        right = column_number(match[3])
        top = int(match[2])
        bottom = int(match[4] or LAST_SHEET_ROW)
        if left <= right and top <= bottom:
            bounds = {
                "first_column": left,
                "last_column": right,
                "header_row": top,
                "last_row": bottom,
            }
            return {**bounds, "open_ended": not match[4]}
    raise ValueError(f"{cell_range!r} is no range like A2:M40 or A2:M")


def _schema_from_headers(headers: Iterable[str | None]) -> StructType:
    """Build a schema from headers. Spark is case-insensitive, so keep the first of any that differ only by case."""
    fields = {
        name: StructField(name, dtype) for name, dtype in METADATA_COLUMNS.items()
    }
    for header in filter(None, headers):
        fields.setdefault(header.lower(), StructField(header, StringType()))
    return StructType(list(fields.values()))
