"""Revision reports for published figures: cell-level changes between two timestamps, and monthly totals by vintage.

Both jobs read the stored bank fact history, so they need no raw tables and return the same rows whether the warehouse
was rebuilt, refreshed or streamed. Without a ``warehouse``, they first build that history from the raw bank tables.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from ledgerstar.functions.conversions import AMOUNT_TOTAL_TYPE
from ledgerstar.layout import BANK_KEY, BANK_MAPPING, MONTHLY_AMOUNTS, SNAPSHOT_CUTOFF
from ledgerstar.operators import history
from ledgerstar.operators.mart import Mart
from ledgerstar.operators.publishing import create_scratch_folder
from ledgerstar.plans.facts import BANK_FACTS, MONTHLY_FACT, BankFact
from ledgerstar.plans.warehouse import build_snapshot, run_concurrently

# Wide enough to hold the difference between any two amounts or any two ratios without precision loss.
CHANGE = "decimal(23,6)"
SECONDS_PER_DAY = 86_400


def restatement_log(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    since: datetime = SNAPSHOT_CUTOFF,
    until: datetime | None = None,
) -> DataFrame:
    """Return every cell in the two bank facts that was published before ``since`` and differs as of ``until``.

    Each row has the old and new values as strings, their difference if both are numeric, and the source file and load
    time of the new version, so the change can be traced to its sender. ``restatements`` counts the versions of that
    row added in the interval. Reverted changes and newly inserted rows are excluded. If ``until`` is None, the
    comparison is against the current facts.
    """
    mart = _open_mart_with_history(spark, data_dir, warehouse, BANK_FACTS)
    logs = []
    for fact in BANK_FACTS:
        changed_rows = history.read_changes(mart, fact.name, since, until).filter(
            F.isnotnull("before")
        )
        cell_diffs = []
        for column in (column for column in fact.columns if column not in BANK_KEY):
            old = F.col(f"before.{column}")
            new = F.col(f"after.{column}")
            is_decimal = isinstance(
                changed_rows.schema["after"].dataType[column].dataType, DecimalType
            )
            cell_diff = F.struct(
                F.lit(column).alias("column_name"),
                old.cast("string").alias("old_value"),
                new.cast("string").alias("new_value"),
                (new - old if is_decimal else F.lit(None)).cast(CHANGE).alias("change"),
            )
            cell_diffs.append(F.when(~old.eqNullSafe(new), cell_diff))
        log = changed_rows.select(
            F.lit(fact.name).alias("table_name"),
            *BANK_KEY,
            F.inline(F.array_compact(F.array(*cell_diffs))),
            (F.col("after.version_no") - F.col("before.version_no")).alias(
                "restatements"
            ),
            "after.source_file",
            "after.loaded_at",
        )
        logs.append(log)
    return reduce(DataFrame.unionByName, logs)


def revision_triangle(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return each report month's all-bank totals as of the end of every load month that affected them.

    The load month, in UTC, is the ``vintage``, and a report date's first publication has ``vintage_no`` 1. The delta
    from the previous vintage is split into ``added_million``, the first version of each bank's figures, and
    ``restated_million``, the net change from all later versions. This indicates how reliable a newly published total is.

    To avoid building a snapshot per vintage, each version emits a positive delta at ``loaded_at`` and a negative delta
    at ``valid_to``. A running sum over these deltas computes every total in one pass.
    """
    versions = history.read_versions(
        _open_mart_with_history(spark, data_dir, warehouse, [MONTHLY_FACT]),
        MONTHLY_FACT.name,
    )
    start_event = F.struct(
        F.col("loaded_at").alias("time"),
        F.lit(1).alias("sign"),
        (F.col("version_no") == 1).alias("new"),
    )
    end_event = F.struct(
        F.col("valid_to").alias("time"),
        F.lit(-1).alias("sign"),
        F.lit(False).alias("new"),
    )

    def sum_deltas(amount_column: str) -> Column:
        signed_amount = F.col(amount_column) * F.col("sign")
        is_new = F.col("new")
        return F.struct(
            F.lit(amount_column).alias("metric"),
            F.sum(F.when(is_new, signed_amount).otherwise(0))
            .cast(AMOUNT_TOTAL_TYPE)
            .alias("added"),
            F.sum(F.when(is_new, 0).otherwise(signed_amount))
            .cast(AMOUNT_TOTAL_TYPE)
            .alias("restated"),
        )

    deltas = (
        versions.select(
            "report_date", *MONTHLY_AMOUNTS, F.inline(F.array(start_event, end_event))
        )
        .filter(F.isnotnull("time"))
        .groupBy("report_date", _utc_month_end("time").alias("vintage"))
        .agg(
            F.count_if("new").alias("new_banks"),
            F.array(*map(sum_deltas, MONTHLY_AMOUNTS)).alias("steps"),
        )
        .select("report_date", "vintage", "new_banks", F.inline("steps"))
    )
    # Each window partition has one row per load month, regardless of the number of banks and versions.
    vintage_window = Window.partitionBy("report_date", "metric").orderBy("vintage")
    return deltas.select(
        "report_date",
        "metric",
        "vintage",
        F.row_number().over(vintage_window).alias("vintage_no"),
        F.sum("new_banks").over(vintage_window).alias("bank_count"),
        F.sum(F.col("added") + F.col("restated"))
        .over(vintage_window)
        .cast(AMOUNT_TOTAL_TYPE)
        .alias("total_million"),
        F.col("added").alias("added_million"),
        F.col("restated").alias("restated_million"),
    )


def _open_mart_with_history(
    spark: SparkSession, data_dir: str, warehouse: str | None, facts: Sequence[BankFact]
) -> Mart:
    if not warehouse:
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        warehouse = create_scratch_folder(spark)
        build = partial(
            build_snapshot, mapping=mapping, warehouse=warehouse, cutoff=None
        )
        run_concurrently(
            spark,
            [partial(build, fact, fact.read_raw(spark, data_dir)) for fact in facts],
        )
    return Mart(spark, warehouse)


def _utc_month_end(timestamp_column: str) -> Column:
    return F.last_day(
        F.date_from_unix_date(
            F.floor(F.unix_seconds(timestamp_column) / SECONDS_PER_DAY).cast("int")
        )
    )
