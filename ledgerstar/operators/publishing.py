"""Atomic publishing of validated, immutable Parquet tables.

Parquet has no keys or constraints, and an interrupted write leaves partial output. A table is therefore written to a
hidden draft folder, validated as written, and only then committed atomically together with its quarantine:

- On a file system with atomic directory renames, such as HDFS, the draft is renamed into place.
- On an object store, the draft stays under ``<table>/_drafts`` and is committed by an empty marker file next to it.
  Nothing is renamed. An interrupted write has no marker, and a retry uses a new draft.

``read_table`` supports both layouts. Each table must have a single writer.
"""

import os
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import or_
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Location of a table's rejected rows. Readers of the table skip folders whose name starts with an underscore.
QUARANTINE_PATH = "_quarantine/rows"
# Struct column that is null for accepted rows and holds the quarantine record for rejected rows.
REJECTION = "rejection"
# Environment variable that sets the scratch folder for a local session with no checkpoint directory.
LOCAL_SCRATCH_ENV_VAR = "LEDGERSTAR_LOCAL_SCRATCH"
# Session config key that selects "rename" or "marker". The default depends on the file system scheme.
PUBLISH_MODE_KEY = "spark.ledgerstar.publishBy"
ATOMIC_RENAME_SCHEMES = {"file", "hdfs", "viewfs", "webhdfs", "swebhdfs"}
# Loads rewrite whole date partitions, and exact amounts compress much better with this codec than with Spark's default.
COMPRESSION = "zstd"

# A draft is named like a partition, so that a single partitioned write can put rejected rows in a sibling folder.
ACCEPTED_ROWS = "refused=false"
REFUSED_ROWS = "refused=true"
DRAFTS, MARKER = "_drafts", ".published"


class Load(NamedTuple):
    """The accepted and rejected rows for a table. Each rejected row has a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


class LoadRefused(Exception):
    """A load violated its table's constraints, and nothing was published."""


def publish_table(
    rows: DataFrame, path: str, *, by_rename: bool = False, **rules: object
) -> DataFrame:
    """Atomically publish ``rows`` as a new table at ``path`` and return the stored table.

    The load is rejected if it violates the ``rules``, which are passed to ``write_validated``. Set ``by_rename`` to
    force a rename on any file system, for readers that do not support commit markers.
    """
    with publication(rows.sparkSession, path, by_rename) as draft:
        write_validated(rows, draft, **rules)
    table = read_table(rows.sparkSession, path, rows.schema)
    return table.select(
        *[
            f"`{name}`"
            for name in rows.columns
            if not (rules.get("judged") and name == REJECTION)
        ]
    )


@contextmanager
def publication(
    spark: SparkSession, path: str, by_rename: bool = False
) -> Iterator[str]:
    """Yield a new draft folder that is committed to ``path`` on success and deleted on failure."""
    if is_published(spark, path):
        raise FileExistsError(f"{path} is already published")
    file_system, target = _resolve_hadoop_path(spark, path)
    default_mode = (
        "rename"
        if file_system.getUri().getScheme() in ATOMIC_RENAME_SCHEMES
        else "marker"
    )
    mode = "rename" if by_rename else spark.conf.get(PUBLISH_MODE_KEY, default_mode)
    if mode not in ("rename", "marker"):
        raise ValueError(
            f"{PUBLISH_MODE_KEY} must be 'rename' or 'marker', not {mode!r}"
        )
    # A folder containing drafts from an interrupted write cannot be the target of a rename.
    by_marker = mode == "marker" or file_system.exists(target)

    draft_id = uuid.uuid4().hex
    draft_path = (
        f"{path}/{DRAFTS}/{draft_id}"
        if by_marker
        else f"{target.getParent().toString()}/_draft-{draft_id}"
    )
    (_, draft_root), (_, data_folder) = _resolve_hadoop_path(
        spark, draft_path
    ), _resolve_hadoop_path(spark, f"{draft_path}/{ACCEPTED_ROWS}")
    keep_draft = False
    try:
        yield f"{draft_path}/{ACCEPTED_ROWS}"
        file_system.mkdirs(data_folder)
        if is_published(spark, path):
            raise FileExistsError(f"{path} was published by another writer")
        if by_marker:
            keep_draft = True
            file_system.create(draft_root.suffix(MARKER), False).close()
        elif not file_system.rename(data_folder, target):
            raise OSError(f"could not move {draft_path} to {path}")
    finally:
        if not keep_draft:
            file_system.delete(draft_root, True)


def write_validated(
    rows: DataFrame,
    folder: str,
    *,
    key: Sequence[str] = (),
    required: Sequence[str] = (),
    checks: Mapping[str, Column] | None = None,
    rejected: DataFrame | Callable[[DataFrame], DataFrame] | None = None,
    judged: bool = False,
    partition_by: str | None = None,
    strict: bool = False,
) -> None:
    """Write ``rows`` to a new, unpublished ``folder`` and raise ``LoadRefused`` if they violate a constraint.

    The load is rejected if a ``key`` is duplicated, a key or ``required`` column is null, or one of the named
    ``checks`` is false for a row; as in SQL, a check that evaluates to null passes. Nulls and failed checks are counted
    during the write, so only the key is read back. ``rejected`` is a DataFrame, or a function of the written table,
    that supplies the rows to quarantine. With ``strict``, any rejected row fails the load.

    For rows that are expensive to compute, set ``judged`` and include a ``REJECTION`` column instead. A single write to
    a ``publication`` draft then splits accepted from rejected rows. The column stays in the table's files, all null.
    """
    spark = rows.sparkSession
    observation = Observation()
    violations = {f"not_{name}": ~check for name, check in (checks or {}).items()}
    if key or required:
        violations["null_rows"] = reduce(
            or_, map(F.isnull, dict.fromkeys([*key, *required]))
        )
    is_accepted = F.isnull(REJECTION) if judged else F.lit(True)
    metrics = [
        F.count_if(is_accepted & is_violated).alias(name)
        for name, is_violated in violations.items()
    ]
    observed = rows.observe(observation, *metrics) if metrics else rows

    if judged:
        draft_path = folder.removesuffix(f"/{ACCEPTED_ROWS}")
        observed.withColumn("refused", ~is_accepted).write.parquet(
            draft_path, partitionBy="refused", compression=COMPRESSION
        )
        rejected_partition = rows.limit(0)
        if _exists(spark, f"{draft_path}/{REFUSED_ROWS}"):
            rejected_partition = spark.read.schema(rows.schema).parquet(
                f"{draft_path}/{REFUSED_ROWS}"
            )
        rejected = rejected_partition.select(f"{REJECTION}.*")
    else:
        observed.write.parquet(
            folder, partitionBy=partition_by, compression=COMPRESSION
        )
    # An empty partitioned write produces no file from which readers could infer the schema.
    if (
        not _exists(spark, folder)
        or partition_by
        and not any(list_partition_values(spark, folder, partition_by))
    ):
        rows.limit(0).write.mode("append").parquet(folder)

    violation_counts = (
        {name: count for name, count in observation.get.items() if count}
        if metrics
        else {}
    )
    if key or callable(rejected):
        written = spark.read.schema(rows.schema).parquet(folder)
    if key and (
        duplicate_count := written.groupBy(*key)
        .agg(F.count("*").alias("_rows"))
        .filter("_rows > 1")
        .count()
    ):
        violation_counts["duplicate_keys"] = duplicate_count
    if violation_counts:
        raise LoadRefused(f"{folder} breaks its constraints: {violation_counts}")
    if rejected is not None:
        rejected = rejected if isinstance(rejected, DataFrame) else rejected(written)
        rejected.write.parquet(f"{folder}/{QUARANTINE_PATH}")
        if strict:
            quarantine = spark.read.schema(rejected.schema).parquet(
                f"{folder}/{QUARANTINE_PATH}"
            )
            if reason_counts := dict(quarantine.groupBy("reason").count().collect()):
                raise LoadRefused(f"{folder} has rejected rows: {reason_counts}")


def resolve_table_folder(spark: SparkSession, path: str) -> str:
    """Return the data folder of the table at ``path``. Raises if it contains only uncommitted drafts."""
    if not _exists(spark, f"{path}/{DRAFTS}"):
        return path
    if not (draft_id := _find_committed_draft(spark, path)):
        raise FileNotFoundError(f"{path} is not published")
    return f"{path}/{DRAFTS}/{draft_id}/{ACCEPTED_ROWS}"


def read_table(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a published table, whether it was committed by rename or by marker."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        resolve_table_folder(spark, path)
    )


def read_quarantine(spark: SparkSession, path: str) -> DataFrame | None:
    """Return a published table's rejected rows, or None if it has no quarantine."""
    folder = f"{resolve_table_folder(spark, path)}/{QUARANTINE_PATH}"
    return spark.read.parquet(folder) if _exists(spark, folder) else None


def is_published(spark: SparkSession, path: str) -> bool:
    """Return whether a committed table exists at ``path``. Incomplete tables only ever exist as drafts."""
    return _exists(spark, path) and (
        not _exists(spark, f"{path}/{DRAFTS}")
        or bool(_find_committed_draft(spark, path))
    )


def next_batch_id(spark: SparkSession, path: str) -> int:
    """Return the next unused batch ID for a table published incrementally as ``batch=0``, ``batch=1`` and so on."""
    return max(map(int, list_partition_values(spark, path, "batch")), default=-1) + 1


def list_published_batches(spark: SparkSession, path: str) -> Iterator[int]:
    """Return the IDs of the committed batches under ``path``, newest first."""
    batch_ids = sorted(
        map(int, list_partition_values(spark, path, "batch")), reverse=True
    )
    return (
        batch_id
        for batch_id in batch_ids
        if is_published(spark, f"{path}/batch={batch_id}")
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder inside ``spark.checkpoint.dir`` that lasts until the application ends.

    What is written there survives the loss of any executor. Only a session that runs in one JVM may leave the setting
    out. It then uses the folder that its caller names in ``LOCAL_SCRATCH``, or else Spark's own warehouse folder.
    """
    scratch_root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not scratch_root:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_root = os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    file_system, folder = _resolve_hadoop_path(
        spark, f"{scratch_root}/ledgerstar-{uuid.uuid4().hex}"
    )
    file_system.mkdirs(folder)
    file_system.deleteOnExit(folder)
    return file_system.makeQualified(folder).toString()


def stored(
    rows: DataFrame, scratch_folder: str | None = None, **options: str
) -> DataFrame:
    """Materialize ``rows`` for reuse by writing them to a new path under ``scratch_folder`` and reading them back.

    Unlike a checkpoint, the result is columnar and has size statistics that Spark uses to plan broadcast joins.
    """
    path = f"{scratch_folder or create_scratch_folder(rows.sparkSession)}/{uuid.uuid4().hex}"
    rows.write.options(**options).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark resolves it, so that task code opens the same file system."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch folder and delete it when the block exits, for steps that run often or write a lot of data."""
    path = create_scratch_folder(spark)
    file_system, folder = _resolve_hadoop_path(spark, path)
    try:
        yield path
    finally:
        file_system.delete(folder, True)
        file_system.cancelDeleteOnExit(folder)


def list_partition_values(spark: SparkSession, path: str, column: str) -> Iterator[str]:
    """Return the partition values of ``column`` directly under ``path``, as strings."""
    return (
        name.removeprefix(f"{column}=")
        for name in _list_names(spark, path)
        if name.startswith(f"{column}=")
    )


def _find_committed_draft(spark: SparkSession, path: str) -> str | None:
    markers = (
        name for name in _list_names(spark, f"{path}/{DRAFTS}") if name.endswith(MARKER)
    )
    return min((name.removesuffix(MARKER) for name in markers), default=None)


def _list_names(spark: SparkSession, path: str) -> Iterator[str]:
    file_system, folder = _resolve_hadoop_path(spark, path)
    entries = file_system.listStatus(folder) if file_system.exists(folder) else []
    return (entry.getPath().getName() for entry in entries)


def _exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``. PySpark has no API to check or rename paths."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
