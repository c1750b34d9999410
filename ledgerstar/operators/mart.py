"""Warehouse snapshots: the initial build overlaid with the additions and revisions of later loads.

Published tables are immutable. A load writes a *revision* containing its staged rows and a full rewrite of each fact
or history date partition it affects. It then commits that revision by publishing a small index that maps each table
and date to its revisions. A reader therefore opens one folder per date regardless of the number of loads, and each
load is atomic across staging and fact tables::

    staging/<table>, mart/<table>/report_date=...            initial build
    mart/revisions/batch=<n>/staging=<table>                 rows staged by load n
    mart/revisions/batch=<n>/fact=<table>/report_date=...    partitions rewritten by load n
    mart/adopted/batch=<n>                                   the index after load n; the highest is current
    mart/by_bank/<fact>/batch=<n>                            a copy bucketed by bank, as of load n

Every index is retained, which allows time travel and rollback to any load without copying data.
"""

import hashlib
from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.layout import FACT_COLUMNS, LOAD_STAMPS, MODEL_KEYS
from ledgerstar.operators.publishing import (
    REJECTION,
    LoadRefused,
    qualify_path,
    is_published,
    next_batch_id,
    list_partition_values,
    publication,
    publish_table,
    list_published_batches,
    read_table,
    resolve_table_folder,
    write_validated,
)

# A staging table has one index row per batch, with a null date.
INDEX = "fact string, report_date date, batch int"
# Batch ID for rows from the initial build that no load has revised.
FIRST_BUILD = -1


class Mart:
    """A consistent snapshot of the stored tables, plus any changes made through this instance.

    It shows the tables as of its creation, or as of an earlier ``load`` or the ``FIRST_BUILD``. Unlike a fact's
    history, which late-arriving rows can correct, a snapshot is exactly what readers saw at the time.
    """

    def __init__(self, spark: SparkSession, warehouse: str, load: int | None = None):
        self.spark, self.warehouse = spark, warehouse
        self.revisions = f"{warehouse}/mart/revisions"
        self.adopted = f"{warehouse}/mart/adopted"
        self.load = self._latest_load() if load is None else load
        if load not in (None, FIRST_BUILD) and not is_published(
            spark, f"{self.adopted}/batch={load}"
        ):
            raise ValueError(
                f"{warehouse} has no load {load}; its latest is {self._latest_load()}"
            )
        # Safe to collect: each table has a row per load or period end, and fewer than 100,000 period ends are valid.
        index = (
            read_table(spark, f"{self.adopted}/batch={self.load}", INDEX).collect()
            if self.load >= 0
            else []
        )
        self.batch_of = {(name, day): batch for name, day, batch in index if day}
        self.staged_batches = {}
        for name, _, batch in sorted(row for row in index if not row.report_date):
            self.staged_batches.setdefault(name, []).append(batch)
        self.adopted_index = self._index()
        # Batch ID for any writes from this snapshot. Skips revisions left behind by interrupted loads.
        self.batch = max(
            next_batch_id(spark, self.revisions), next_batch_id(spark, self.adopted)
        )

    def fact(self, name: str, with_lineage: bool = False) -> DataFrame:
        """Return a fact's current rows. ``with_lineage`` adds ``batch`` and, for a bank fact, the load metadata."""
        rows = self.overlay(
            name, read_table(self.spark, f"{self.warehouse}/mart/{name}")
        )
        lineage_columns = [
            column
            for column in [*LOAD_STAMPS, "batch"]
            if with_lineage and column in rows.columns
        ]
        return rows.select(*FACT_COLUMNS[name], *lineage_columns)

    def overlay(self, name: str, base_table: DataFrame) -> DataFrame:
        """Replace the revised date partitions of ``base_table`` and add each row's source ``batch``."""
        batch_by_date = self._revised(name)
        rows = base_table.withColumn("batch", F.lit(FIRST_BUILD))
        if batch_by_date:
            rows = rows.filter(~F.col("report_date").isin(list(batch_by_date)))
        partition_paths = [
            f"{self.revisions}/batch={batch}/fact={name}/report_date={day}"
            for day, batch in batch_by_date.items()
            if batch is not None
        ]
        if partition_paths:
            revised_rows = (
                self.spark.read.option("basePath", self.revisions)
                .parquet(*partition_paths)
                .drop("fact")
            )
            rows = rows.unionByName(revised_rows, allowMissingColumns=True)
        return rows.withColumn("report_date", F.col("report_date").cast("date"))

    def fact_by_bank(self, name: str) -> DataFrame:
        """Return a bank fact's current rows, using its latest bucketed copy if one exists.

        A window or join on ``bank_code`` then shuffles only the dates revised or restored since the copy was written.
        Those rows are repartitioned to match the buckets, so Spark can union both sides partition by partition.
        Spark reads bucketing metadata only from its catalog, so the copy is registered as an external table.
        """
        bucketed_root = f"{self.warehouse}/mart/by_bank/{name}"
        latest_batch = self._latest_revision(name)
        # Skip copies newer than this snapshot, since they contain rows it must not see.
        bucketed_batch = next(
            (
                batch
                for batch in list_published_batches(self.spark, bucketed_root)
                if batch <= latest_batch
            ),
            None,
        )
        if bucketed_batch is None:
            return self.fact(name)
        folder = resolve_table_folder(
            self.spark, f"{bucketed_root}/batch={bucketed_batch}"
        )
        (num_buckets,) = list_partition_values(self.spark, folder, "buckets")
        data_path = qualify_path(self.spark, f"{folder}/buckets={num_buckets}")
        schema_ddl = self.fact(name).schema.toDDL()
        table_name = _catalog_name(data_path)
        escaped_path = data_path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema_ddl}) USING parquet CLUSTERED BY (bank_code) "
            f"SORTED BY (bank_code, report_date) INTO {int(num_buckets)} BUCKETS LOCATION '{escaped_path}'"
        )
        stale_dates = self.differing_dates(
            Mart(self.spark, self.warehouse, bucketed_batch), name
        )
        if not stale_dates:
            return self.spark.table(table_name)
        is_stale = F.col("report_date").isin(stale_dates)
        revised_rows = (
            self.fact(name).filter(is_stale).repartition(int(num_buckets), "bank_code")
        )
        # Spark treats both sides as co-partitioned only after the table qualifier is removed from the columns.
        return (
            self.spark.table(table_name)
            .filter(~is_stale)
            .toDF(*revised_rows.columns)
            .union(revised_rows)
        )

    def store_by_bank(self, name: str, num_buckets: int) -> None:
        """Publish a bank fact's current rows bucketed by bank, one file per bucket, unless already published."""
        path = (
            f"{self.warehouse}/mart/by_bank/{name}/batch={self._latest_revision(name)}"
        )
        if not is_published(self.spark, path):
            with publication(self.spark, path) as draft:
                # A bank has at most one row per period end, so no single bank can skew its bucket.
                writer = (
                    self.fact(name)
                    .repartition(num_buckets, "bank_code")
                    .write.bucketBy(num_buckets, "bank_code")
                )
                data_path = qualify_path(self.spark, f"{draft}/buckets={num_buckets}")
                writer.sortBy(*MODEL_KEYS[name]).saveAsTable(
                    _catalog_name(data_path), "parquet", path=data_path
                )
                self.spark.sql(f"DROP TABLE {_catalog_name(data_path)}")

    def has_staging(self, name: str) -> bool:
        return is_published(self.spark, f"{self.warehouse}/staging/{name}")

    def staged(self, name: str) -> DataFrame:
        """Return a staging table's rows from all loads so far. In a bank panel, ``copies`` counts a row's occurrences."""
        batches = self.staged_batches.get(name, [FIRST_BUILD])
        dfs = []
        if FIRST_BUILD in batches:
            dfs.append(
                read_table(self.spark, f"{self.warehouse}/staging/{name}").drop(
                    REJECTION
                )
            )
            if "bank_code" in dfs[0].columns and "copies" not in dfs[0].columns:
                dfs[0] = dfs[0].withColumn("copies", F.lit(1))
        if paths := [
            f"{self.revisions}/batch={batch}/staging={name}"
            for batch in batches
            if batch != FIRST_BUILD
        ]:
            dfs.append(self.spark.read.parquet(*paths))
        return reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
        )

    def model(self) -> dict[str, DataFrame]:
        """Return the two dimensions and the four current fact tables, keyed by name."""
        return {
            name: (
                self.fact(name)
                if name in FACT_COLUMNS
                else read_table(self.spark, f"{self.warehouse}/core/{name}")
            )
            for name in MODEL_KEYS
        }

    def stage(
        self,
        name: str,
        rows: DataFrame,
        rejected: DataFrame | None = None,
        replace: bool = False,
    ) -> None:
        """Append ``rows`` to a staging table, or overwrite it if ``replace``. Local to this snapshot until committed."""
        write_validated(
            rows,
            f"{self.revisions}/batch={self.batch}/staging={name}",
            rejected=rejected,
        )
        self.staged_batches[name] = [
            *([] if replace else self.staged_batches.get(name, [FIRST_BUILD])),
            self.batch,
        ]

    def revise(
        self, name: str, dates: Iterable[date], rows: DataFrame, **rules: object
    ) -> None:
        """Overwrite a table's partitions for ``dates`` with ``rows``, which must pass ``write_validated``'s rules.

        The change is local to this snapshot until committed with ``adopt``.
        """
        path = f"{self.revisions}/batch={self.batch}/fact={name}"
        write_validated(
            rows,
            path,
            key=MODEL_KEYS.get(name, ()),
            partition_by="report_date",
            **rules,
        )
        # A date with no remaining rows maps to no batch.
        written_dates = set(list_partition_values(self.spark, path, "report_date"))
        self.batch_of.update(
            {
                (name, day): self.batch if str(day) in written_dates else None
                for day in dates
            }
        )

    def revised_dates(self, name: str) -> list[date]:
        """Return the dates of the fact partitions rewritten through this snapshot."""
        return [
            day
            for (fact, day), batch in self.batch_of.items()
            if (fact, batch) == (name, self.batch)
        ]

    def differing_dates(self, other: "Mart", name: str) -> list[date]:
        """Return the dates of a table that the two snapshots read from different revisions. All others are identical."""
        own_batches = self._revised(name)
        other_batches = other._revised(name)
        return [
            day
            for day in own_batches | other_batches
            if own_batches.get(day, FIRST_BUILD) != other_batches.get(day, FIRST_BUILD)
        ]

    def restore(self, other: "Mart") -> None:
        """Restore staging, fact and history tables to the state of ``other``. Local to this snapshot until committed."""
        self.batch_of = dict(other.batch_of)
        self.staged_batches = {
            name: list(batches) for name, batches in other.staged_batches.items()
        }

    def adopt(self) -> None:
        """Atomically commit this snapshot's changes. Does nothing if there are none.

        The commit is rejected if a load newer than this snapshot's base load exists, since it would be overwritten.
        """
        if self._index() != self.adopted_index:
            if (latest := self._latest_load()) != self.load:
                raise LoadRefused(
                    f"this load builds on load {self.load}, but load {latest} has been adopted since"
                )
            index = self.spark.createDataFrame(list(self._index()), INDEX)
            publish_table(index.coalesce(1), f"{self.adopted}/batch={self.batch}")

    def _latest_load(self) -> int:
        return next(list_published_batches(self.spark, self.adopted), FIRST_BUILD)

    def _revised(self, name: str) -> dict[date, int | None]:
        return {
            day: batch
            for (table, day), batch in self.batch_of.copy().items()
            if table == name
        }

    def _latest_revision(self, name: str) -> int:
        return max(
            (batch for batch in self._revised(name).values() if batch is not None),
            default=FIRST_BUILD,
        )

    def _index(self) -> set[tuple[str, date | None, int | None]]:
        staging_entries = {
            (name, None, batch)
            for name, batches in self.staged_batches.items()
            for batch in batches
        }
        return staging_entries | {
            (*partition, batch) for partition, batch in self.batch_of.items()
        }


def _catalog_name(folder: str) -> str:
    return f"ledgerstar_{hashlib.sha256(folder.encode()).hexdigest()[:32]}"
