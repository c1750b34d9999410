"""Type 2 slowly changing dimension (SCD2) history for bank facts: every row version with its validity interval.

A new *version* starts with the first record for a bank and date, and with each later record that differs from the
previous one. It is valid from ``loaded_at`` until ``valid_to``, so a point-in-time query is a simple filter.

Records that repeat the previous values are also kept, with a null ``version_no``. A late-arriving row can fall between
two identical records and turn the second into a new version, so dropping them would make the result depend on arrival
order. The history is partitioned by date, and loads update it together with its fact table.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerstar.layout import BANK_KEY, FACT_COLUMNS, LOAD_STAMPS
from ledgerstar.operators.mart import Mart
from ledgerstar.operators.publishing import (
    is_published,
    publish_table,
    read_quarantine,
    read_table,
    stored,
)
from ledgerstar.operators.sieves import KeySieve

VERSION_COLUMNS = ["version_no", "valid_to", "changed_columns"]
# Each key's records are split into load-time spans of this length, so that a skewed key is spread across many tasks.
SPAN_SECONDS = 3600
# A key with up to this many records is not considered skewed and fits in a single window partition.
MAX_WINDOW_ROWS = 10_000


def read_versions(mart: Mart, name: str) -> DataFrame:
    """Return every version of a stored bank fact, with its columns, load metadata and ``VERSION_COLUMNS``."""
    return _read_history(mart, name).filter(F.isnotnull("version_no"))


def as_of(mart: Mart, name: str, timestamp: datetime | None) -> DataFrame:
    """Return a bank fact as if built from the rows loaded before ``timestamp``, or its current state if None."""
    return (
        read_versions(mart, name)
        .filter(_is_valid_as_of(timestamp))
        .select(*FACT_COLUMNS[name])
        if timestamp
        else mart.fact(name)
    )


def read_changes(
    mart: Mart, name: str, since: datetime, until: datetime | None = None
) -> DataFrame:
    """Return the bank fact keys whose version changed between just before ``since`` and just before ``until`` (or now).

    ``before`` and ``after`` hold the two versions, and ``before`` is null for a new key. The scan keeps only versions
    that were valid at exactly one of the two times, so at most two rows per changed key are shuffled.
    """
    if until and until < since:
        raise ValueError(f"the comparison ends at {until}, before it begins at {since}")
    was_valid = _is_valid_as_of(since)
    is_valid = _is_valid_as_of(until)
    versions = read_versions(mart, name)
    version = F.struct(*versions.drop(*BANK_KEY).columns)
    # Unlike the inequality test, these predicates are pushed down to Parquet, which skips files using their statistics.
    is_modified = (F.col("loaded_at") >= since) | (F.col("valid_to") >= since)
    return (
        versions.filter(is_modified & (was_valid != is_valid))
        .groupBy(*BANK_KEY)
        .agg(
            F.max(F.when(was_valid, version)).alias("before"),
            F.max(F.when(is_valid, version)).alias("after"),
        )
    )


def store_history(mart: Mart, name: str) -> None:
    """Publish the history of a bank fact's initial build, unless it is already published."""
    path = f"{mart.warehouse}/mart/{_history_table_name(name)}"
    if not is_published(mart.spark, path):
        publish_table(
            _derive_initial_history(mart, name, by_date=True),
            path,
            partition_by="report_date",
        )


def extend_history(
    mart: Mart, name: str, qualified: DataFrame, scratch_folder: str
) -> None:
    """Merge qualifying rows, in any arrival order, into a bank fact's history. ``mart.adopt`` commits the change.

    Versions are recomputed only for the incoming keys, and only date partitions with new data are rewritten, so loads
    are idempotent. Intermediate tables are written to ``scratch_folder``.
    """
    incoming = qualified.select(*FACT_COLUMNS[name], *LOAD_STAMPS)
    load_key = [*BANK_KEY, "loaded_at"]
    # There are fewer than 100,000 valid period-end dates, which bounds what is collected to the driver.
    history = _read_history(mart, name).filter(
        F.col("report_date").isin(_collect_report_dates(incoming))
    )
    candidates, unaffected = KeySieve(incoming.select(*BANK_KEY), scratch_folder).split(
        history
    )
    incoming_keys = incoming.select(*BANK_KEY, F.lit(True).alias("is_sent")).distinct()
    candidates = stored(
        candidates.join(incoming_keys, BANK_KEY, "left"), scratch_folder
    )
    existing = candidates.filter("is_sent").drop("is_sent", *VERSION_COLUMNS)

    latest_incoming = (
        incoming.groupBy(*load_key)
        .agg(F.max("row_id").alias("last_row_id"))
        .alias("sent")
    )
    same_load_key = [
        F.col(f"sent.{column}") == F.col(f"earlier.{column}") for column in load_key
    ]
    already_loaded = [*same_load_key, F.col("last_row_id") <= F.col("row_id")]
    if dates := _collect_report_dates(
        latest_incoming.join(existing.alias("earlier"), already_loaded, "left_anti")
    ):
        is_revised = F.col("report_date").isin(dates)
        combined = existing.unionByName(incoming).filter(is_revised)
        versioned = _choose_versioning_strategy(combined)(combined, name)
        merged = versioned.unionByName(
            candidates.filter(is_revised & F.isnull("is_sent")).drop("is_sent")
        )
        rows = unaffected.filter(is_revised).unionByName(
            merged.hint("rebalance", "report_date")
        )
        mart.revise(_history_table_name(name), dates, rows)


def number_versions(
    qualified: DataFrame, name: str, precedence: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Deduplicate a fact's qualifying rows by bank, date and load time, and add the ``VERSION_COLUMNS``.

    Ties on load time go to the row with the highest ``precedence``. Comparisons are null-safe. ``changed_columns`` is a
    sorted, comma-separated list of the columns that differ from the previous version.

    To handle skew, records are windowed by key and load-time span rather than by key alone. Each span is aggregated to
    one row, and these summaries give every span its preceding values, prior version count and next version start time.
    """
    columns = sorted(set(FACT_COLUMNS[name]) - set(BANK_KEY))
    values = F.struct(*columns)
    prev_values = F.col("before")
    loaded_at = F.col("loaded_at")
    span_key = [*BANK_KEY, "span"]
    span_window = Window.partitionBy(*span_key)
    key_window = Window.partitionBy(*BANK_KEY)
    rows = (
        _deduplicate_by_load_time(qualified, name, precedence)
        .withColumn("span", F.floor(F.unix_seconds(loaded_at) / SPAN_SECONDS))
        .withColumn("before", F.lag(values).over(span_window.orderBy(loaded_at)))
    )

    # The first row of a span has no previous values yet, so is_changed is null for it.
    is_changed = prev_values != values
    is_first_changed = ~F.col("first_values").eqNullSafe(F.col("values_before"))
    version_count = F.col("inner_starts") + is_first_changed.cast("int")
    span_summaries = (
        rows.groupBy(*span_key)
        .agg(
            F.min_by(values, loaded_at).alias("first_values"),
            F.max_by(values, loaded_at).alias("last_values"),
            F.min(loaded_at).alias("first_load"),
            F.count_if(is_changed).alias("inner_starts"),
            F.min(F.when(is_changed, loaded_at)).alias("first_inner_start"),
        )
        .withColumn(
            "values_before", F.lag("last_values").over(key_window.orderBy("span"))
        )
        .withColumn(
            "first_start",
            F.when(is_first_changed, F.col("first_load")).otherwise(
                F.col("first_inner_start")
            ),
        )
        .select(
            *span_key,
            "values_before",
            (
                F.sum(version_count).over(key_window.orderBy("span")) - version_count
            ).alias("earlier_versions"),
            _min_over_following_rows(F.col("first_start"), key_window, "span").alias(
                "next_start"
            ),
        )
    )

    is_new_version = ~prev_values.eqNullSafe(values)
    version_no = F.col("earlier_versions") + F.count_if(is_new_version).over(
        span_window.orderBy(loaded_at)
    )
    valid_to = F.coalesce(
        _min_over_following_rows(
            F.when(is_new_version, loaded_at), span_window, "loaded_at"
        ),
        "next_start",
    )
    rows = rows.join(span_summaries, span_key).withColumn(
        "before", F.coalesce(prev_values, "values_before")
    )
    return _with_version_columns(rows, name, is_new_version, version_no, valid_to)


def _number_versions_single_window(
    qualified: DataFrame, name: str, precedence: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Compute the same result as ``number_versions`` in a single shuffle, for keys with few records each."""
    values = F.struct(*sorted(set(FACT_COLUMNS[name]) - set(BANK_KEY)))
    loaded_at = F.col("loaded_at")
    key_window = Window.partitionBy(*BANK_KEY)
    ordered_window = key_window.orderBy(loaded_at, *precedence)
    rows = (
        qualified.filter(loaded_at.isNotNull())
        .withColumn(
            "is_last", ~F.lead(loaded_at).over(ordered_window).eqNullSafe(loaded_at)
        )
        .filter("is_last")
        .withColumn("before", F.lag(values).over(ordered_window))
    )
    is_new_version = ~F.col("before").eqNullSafe(values)
    valid_to = _min_over_following_rows(
        F.when(is_new_version, loaded_at), key_window, "loaded_at"
    )
    return _with_version_columns(
        rows,
        name,
        is_new_version,
        F.count_if(is_new_version).over(ordered_window),
        valid_to,
    )


def _choose_versioning_strategy(rows: DataFrame) -> Callable[..., DataFrame]:
    """Choose the versioning function for these rows. Spans need several shuffles and only pay off for skewed keys."""
    skewed_keys = (
        rows.groupBy(*BANK_KEY).count().filter(F.col("count") > MAX_WINDOW_ROWS)
    )
    return _number_versions_single_window if skewed_keys.isEmpty() else number_versions


def _with_version_columns(
    rows: DataFrame,
    name: str,
    is_new_version: Column,
    version_no: Column,
    valid_to: Column,
) -> DataFrame:
    """Project rows to the history schema. Each row must hold the previous record's values in ``before``."""
    columns = sorted(set(FACT_COLUMNS[name]) - set(BANK_KEY))
    prev_values = F.col("before")
    changed = [
        F.when(
            prev_values.isNotNull() & ~prev_values[column].eqNullSafe(F.col(column)),
            column,
        )
        for column in columns
    ]
    return rows.select(
        *FACT_COLUMNS[name],
        *LOAD_STAMPS,
        F.when(is_new_version, version_no.cast("int")).alias("version_no"),
        F.when(is_new_version, valid_to).alias("valid_to"),
        F.when(is_new_version, F.concat_ws(",", *changed)).alias("changed_columns"),
    )


def _is_valid_as_of(timestamp: datetime | None) -> Column:
    """Build a predicate for versions valid just before ``timestamp``, or for current versions if None."""
    is_current = F.isnull("valid_to")
    return (
        (F.col("loaded_at") < timestamp)
        & (is_current | (F.col("valid_to") >= timestamp))
        if timestamp
        else is_current
    )


def _read_history(mart: Mart, name: str) -> DataFrame:
    """Read the current history, deriving the initial history on the fly if it is not published yet."""
    path = f"{mart.warehouse}/mart/{_history_table_name(name)}"
    base_table = (
        read_table(mart.spark, path)
        if is_published(mart.spark, path)
        else _derive_initial_history(mart, name)
    )
    return mart.overlay(_history_table_name(name), base_table).select(
        *FACT_COLUMNS[name], *LOAD_STAMPS, *VERSION_COLUMNS
    )


def _derive_initial_history(mart: Mart, name: str, by_date: bool = False) -> DataFrame:
    """Derive the history of a fact's initial build from its rows and the superseded rows in its quarantine.

    Most keys have a single record, which becomes version 1 without a shuffle.
    """
    path = f"{mart.warehouse}/mart/{name}"
    columns = [*FACT_COLUMNS[name], *LOAD_STAMPS]
    fact = read_table(mart.spark, path)
    quarantine = read_quarantine(mart.spark, path)
    version_defaults = [F.lit(1), F.lit(None).cast("timestamp"), F.lit("")]
    version_defaults = [
        value.alias(column) for column, value in zip(VERSION_COLUMNS, version_defaults)
    ]
    if quarantine is None:
        return fact.select(*columns, *version_defaults)

    # When load times tie, the row already selected for the fact table takes precedence.
    current = fact.filter(F.col("staged_rows") > 1).select(
        *columns, F.lit(True).alias("is_current")
    )
    superseded = quarantine.filter(F.col("reason") == "SUPERSEDED").select(
        *columns, F.lit(False)
    )
    versioned = _choose_versioning_strategy(superseded)(
        current.union(superseded), name, ["is_current", "row_id"]
    )
    # The fact is already partitioned by date, so only the versioned rows need rebalancing for a partitioned write.
    versioned = versioned.hint("rebalance", "report_date") if by_date else versioned
    return (
        fact.filter(F.col("staged_rows") == 1)
        .select(*columns, *version_defaults)
        .unionByName(versioned)
    )


def _deduplicate_by_load_time(
    qualified: DataFrame, name: str, precedence: Sequence[str]
) -> DataFrame:
    """Keep the highest-precedence row per bank, date and load time, with partial aggregation before the shuffle."""
    key = [*BANK_KEY, "loaded_at"]
    values = F.struct(
        *[column for column in [*FACT_COLUMNS[name], *LOAD_STAMPS] if column not in key]
    )
    return (
        qualified.groupBy(*key)
        .agg(F.max_by(values, F.struct(*precedence)).alias("last"))
        .select(*key, "last.*")
    )


def _min_over_following_rows(
    value: Column, window: WindowSpec, order_by: str
) -> Column:
    """Return the minimum over a window's following rows. Descending order makes this a linear-time running minimum."""
    return F.min(value).over(
        window.orderBy(F.desc(order_by)).rowsBetween(Window.unboundedPreceding, -1)
    )


def _collect_report_dates(rows: DataFrame) -> list[date]:
    return [day for (day,) in rows.select("report_date").distinct().collect()]


def _history_table_name(name: str) -> str:
    return name.replace("fact_", "history_")
