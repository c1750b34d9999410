"""Aggregations for data quality audits. Each scans its input once and partially aggregates before the shuffle.

Where a function takes a ``weight``, each row counts as that many rows. Audits use this to count the rows of a
many-to-many join without materializing it.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstar.functions.conversions import cell_text, period_number
from ledgerstar.operators.publishing import stored

PASSING_STATUSES = ["PASS", "INFO", "MATCH", "LOADED"]


class ChecksFailed(Exception):
    """Raised when a report that is required to pass contains failed checks."""


def count_issues(
    df: DataFrame,
    key_columns: Sequence[str],
    conditions: Mapping[str, Column],
    weight: Column | int = 1,
) -> DataFrame:
    """Return one row with ``row_count``, ``duplicate_keys`` and the number of rows matching each named condition.

    ``duplicate_keys`` counts the keys that occur more than once, not the extra rows. Null keys are grouped together.
    """
    weight = F.lit(weight)
    key_counts = df.groupBy(*key_columns).agg(
        F.sum(weight).alias("key_rows"),
        *[
            F.sum(F.when(condition, weight)).alias(name)
            for name, condition in conditions.items()
        ],
    )
    return key_counts.agg(
        F.sum("key_rows").alias("row_count"),
        F.count_if(F.col("key_rows") > 1).alias("duplicate_keys"),
        *[F.sum(name).alias(name) for name in conditions],
    ).fillna(0)


def audit_calendar(
    df: DataFrame,
    grain: int,
    expected_date: Column,
    by: Sequence[str] = (),
    weight: Column | int = 1,
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Check each group's monthly or quarterly ``report_date`` values for gaps, duplicates and incorrect dates.

    ``expected_date`` is the date that a row in that period should have. Null dates are reported only as
    ``invalid_dates``. If a group has no dates, ``first_date``, ``last_date`` and ``missing_periods`` are null.
    Rows matching the named ``conditions`` are counted in the same pass.
    """
    report_date, weight = F.col("report_date"), F.lit(weight)
    conditions = {
        "invalid_dates": report_date.isNull(),
        "bad_label_rows": report_date != expected_date,
        **(conditions or {}),
    }
    period_stats = df.groupBy(
        *by, period_number(report_date, grain).alias("period_no")
    ).agg(
        F.sum(weight).alias("period_rows"),
        F.min(report_date).alias("first_date"),
        F.max(report_date).alias("last_date"),
        *[
            F.sum(F.when(condition, weight)).alias(name)
            for name, condition in conditions.items()
        ],
    )
    calendar_stats = period_stats.groupBy(*by).agg(
        F.sum("period_rows").alias("row_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.count("period_no").alias("period_count"),
        F.count_if(F.isnotnull("period_no") & (F.col("period_rows") > 1)).alias(
            "duplicate_periods"
        ),
        (F.max("period_no") - F.min("period_no") + 1 - F.count("period_no")).alias(
            "missing_periods"
        ),
        *[F.sum(name).alias(name) for name in conditions],
    )
    return calendar_stats.fillna(0, ["row_count", *conditions])


def profile_cells(
    cells: DataFrame,
    by: Sequence[str],
    weight: Column | int = 1,
    conditions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Count the blank, unparseable, negative and zero cells per group, along with those matching ``conditions``.

    ``cells`` has the original text in ``raw_value`` and the parsed value in ``number``. Both are needed because
    blank and unparseable cells both cast to null.
    """
    is_blank, number, weight = (
        cell_text("raw_value").isNull(),
        F.col("number"),
        F.lit(weight),
    )
    conditions = {
        "missing_count": number.isNull() & is_blank,
        "cast_fail_count": number.isNull() & ~is_blank,
        "negative_count": number < 0,
        "zero_count": number == 0,
        **(conditions or {}),
    }
    return cells.groupBy(*by).agg(
        F.sum(weight).alias("rows_checked"),
        *[
            F.sum(F.when(condition, weight).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        ],
    )


def compare_rows(
    source: DataFrame, target: DataFrame, weight: Column | int = 1
) -> DataFrame:
    """Return the distinct rows of both tables, projected to the columns of ``target``, with their count on each side.

    ``only_in_source`` and ``only_in_target`` count the occurrences missing from the other side. This is equivalent to a
    null-safe ``exceptAll`` in both directions, but needs only one shuffle. ``weight`` applies to the source rows.
    """
    columns = target.columns
    source = source.select(
        *columns, F.lit(weight).alias("source_rows"), F.lit(0).alias("target_rows")
    )
    target = target.select(
        *columns, F.lit(0).alias("source_rows"), F.lit(1).alias("target_rows")
    )
    return _count_occurrences(source.unionByName(target), columns)


def compare_by_digest(
    source: DataFrame, target: DataFrame, by: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Compare large, mostly equal tables like ``compare_rows``, but diff rows only in groups whose digests differ.

    A group's digest is its row count and the sum of its 64-bit row hashes. It is order-independent and can be partially
    aggregated, so equal tables shuffle one small row per group and task. A group with matching digests is returned as
    a single row with its ``by`` columns and counts. The probability of missing a difference is about one in 2**64.
    """
    columns = target.columns
    signed_weight = F.col("source_rows") - F.col("target_rows")
    source = source.select(
        *columns,
        F.lit(weight).cast("bigint").alias("source_rows"),
        F.lit(0).alias("target_rows"),
    )
    combined = source.unionByName(
        target.select(
            *columns, F.lit(0).alias("source_rows"), F.lit(1).alias("target_rows")
        )
    )

    # xxhash64 skips nulls, so hash the null indicators too. A sum that overflows is null and counts as a mismatch.
    row_hash = F.xxhash64(*columns, *map(F.isnull, columns))
    hash_halves = [
        F.shiftright(row_hash, 32),
        F.shiftright(F.shiftleft(row_hash, 32), 32),
    ]
    zero_sum_checks = [
        F.try_sum(F.coalesce(F.try_multiply(signed_weight, term), F.lit(1))).eqNullSafe(
            0
        )
        for term in [F.lit(1), *hash_halves]
    ]
    groups = stored(
        combined.groupBy(F.struct(*by).alias("group")).agg(
            F.sum("source_rows").alias("source_rows"),
            F.sum("target_rows").alias("target_rows"),
            reduce(and_, zero_sum_checks).alias("agrees"),
        )
    )
    zero_diffs = dict.fromkeys(
        ["only_in_source", "only_in_target"], F.lit(0).cast("bigint")
    )
    matched_groups = (
        groups.filter("agrees")
        .select("group.*", "source_rows", "target_rows")
        .withColumns(zero_diffs)
    )
    mismatched_groups = stored(
        groups.filter("NOT agrees").select(F.col("group").alias("_differing"))
    )
    join_condition = F.struct(*by) == F.col("_differing")
    rows_to_compare = (
        combined.limit(0)
        if mismatched_groups.isEmpty()
        else combined.join(mismatched_groups, join_condition, "left_semi")
    )
    return _count_occurrences(rows_to_compare, columns).unionByName(
        matched_groups, allowMissingColumns=True
    )


def _count_occurrences(combined: DataFrame, columns: Sequence[str]) -> DataFrame:
    sums = [F.sum(side).alias(side) for side in ("source_rows", "target_rows")]
    matched_count = F.least("source_rows", "target_rows")
    diff_counts = {
        "only_in_source": F.col("source_rows") - matched_count,
        "only_in_target": F.col("target_rows") - matched_count,
    }
    return combined.groupBy(*columns).agg(*sums).withColumns(diff_counts)


def build_check_report(
    counts: DataFrame,
    keep: Sequence[str] = (),
    expected: Mapping[str, Column] | None = None,
    informational: Sequence[str] = (),
) -> DataFrame:
    """Unpivot count columns into rows of ``check_name``, ``actual_count``, ``expected_count`` and ``status``.

    Every column of ``counts`` is a check, except those in ``keep``. The expected count is zero unless overridden in
    ``expected``, whose expressions may reference the ``keep`` columns. A null count fails. The ``informational`` counts
    are reported with status INFO and never fail.
    """
    check_name = F.col("check_name")
    overrides = [
        F.when(check_name == check, count) for check, count in (expected or {}).items()
    ]
    expected_count = F.coalesce(*overrides, F.lit(0)).cast("bigint")
    status = F.when(check_name.isin(*informational), "INFO").when(
        F.col("actual_count") == expected_count, "PASS"
    )
    checks = counts.unpivot(list(keep), None, "check_name", "actual_count")
    return checks.withColumns(
        {"expected_count": expected_count, "status": status.otherwise("FAIL")}
    )


def require_pass(report: DataFrame) -> None:
    """Raise ``ChecksFailed`` if any row of the report has a positive ``issue_count`` or a failing status."""
    if "issue_count" in report.columns:
        failed_checks = report.filter(F.col("issue_count") > 0)
    elif "status" in report.columns:
        failed_checks = report.filter(~F.col("status").isin(PASSING_STATUSES))
    else:
        raise ValueError(
            "this result has no checks to pass: it has neither a status nor an issue count"
        )
    sample_failures = failed_checks.take(10)
    if sample_failures:
        raise ChecksFailed("; ".join(str(row.asDict()) for row in sample_failures))
