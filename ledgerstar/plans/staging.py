"""Staging layer: parse raw text into typed rows, preserving duplicates, zeros and missing values.

Each ``stage_`` job writes its table once under ``<warehouse>/staging`` and quarantines unparseable rows with their
raw text. With ``strict``, a single unparseable cell fails the whole load. The ``type_`` functions implement the
type conversions and are also used by downstream jobs.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.conversions import (
    AMOUNT_TYPE,
    RATIO_TYPE,
    cell_text,
    panel_date,
    pushdown_barrier,
    sheet_date,
    to_number,
)
from ledgerstar.layout import (
    BANK_MAPPING,
    CAPITAL_AMOUNTS,
    CAPITAL_RATIOS,
    CPI_MONTHLY_SERIES,
    CPI_QUARTERLY_SERIES,
    LIQUIDITY_RATIOS,
    MONTHLY_AMOUNTS,
    MONTHLY_HEADERS,
    QUARTERLY_DATES,
    QUARTERLY_HEADERS,
    RATE_SERIES,
    RAW_BANK_MONTHLY,
    RAW_BANK_QUARTERLY,
    RAW_CPI_DETAIL,
    RAW_CPI_MONTHLY,
    RAW_CPI_QUARTERLY,
    RAW_RATES,
)
from ledgerstar.operators.publishing import (
    REJECTION,
    publish_table,
    create_scratch_folder,
)

# Effective date of the current capital framework. Rows are labelled by the framework in force, but not restated.
FRAMEWORK_CHANGE = date(2023, 1, 1)
EARLIER_FRAMEWORK = "Basel III (2013-2022)"
CURRENT_FRAMEWORK = "ADI capital framework (2023+)"

# Header rows of a category CPI sheet. Data starts after the series id row.
DESCRIPTION_ROW = 1
UNIT_ROW = 2
SERIES_ID_ROW = 10
# Sheets are unpivoted in blocks of this many rows. A typical sheet fits in one block.
ROWS_PER_BLOCK = 1000


class TypedRows(NamedTuple):
    """Parse result: accepted rows, rejected rows, and both combined in ``judged`` for a single-pass write."""

    accepted: DataFrame
    rejected: DataFrame
    judged: DataFrame


def _parse_and_split_rows(
    rows: DataFrame,
    keep: Sequence[str],
    dates: Mapping[str, str],
    numbers: Mapping[str, str],
    allow_empty_text: bool = True,
) -> TypedRows:
    """Split rows by parse success into accepted rows with typed columns and rejected rows with their raw text.

    ``dates`` and ``numbers`` map each typed column to its raw column. ``rows`` must contain the parsed values in
    ``parsed_<raw column>``. A null cell is treated as a missing value, never as a parse error.
    """
    has_content = (
        (lambda col: cell_text(col).isNotNull()) if allow_empty_text else F.isnotnull
    )
    invalid_date = reduce(
        or_, [F.isnull(f"parsed_{col}") & F.isnotnull(col) for col in dates.values()]
    )
    bad_number = reduce(
        or_, [F.isnull(f"parsed_{col}") & has_content(col) for col in numbers.values()]
    )
    flagged = rows.withColumn(
        "reason", F.when(invalid_date, "INVALID_DATE").when(bad_number, "BAD_NUMBER")
    )

    column_mapping = {**dates, **numbers}
    typed_cols = [
        F.col(f"parsed_{raw_col}").alias(name)
        for name, raw_col in column_mapping.items()
    ]
    quarantine_cols = [*keep, *column_mapping.values(), "reason"]
    return TypedRows(
        flagged.filter(F.isnull("reason")).select(*keep, *typed_cols),
        flagged.filter(F.isnotnull("reason")).select(*quarantine_cols),
        flagged.select(
            *keep,
            *typed_cols,
            F.when(F.isnotnull("reason"), F.struct(*quarantine_cols)).alias(REJECTION),
        ),
    )


# Bank panels


def type_bank_monthly(raw: DataFrame, mapping: DataFrame) -> TypedRows:
    """Join raw monthly rows to the mapping on the trimmed identifier, and parse the date and the seven amounts.

    Unmapped rows are dropped and duplicates on either side are preserved. Every balance is required every month, so
    unlike in the other sources, empty text is a parse error.

    The load metadata in ``raw`` and all ``mapping`` columns are passed through. Jobs that only count staged rows can
    therefore pre-aggregate duplicate mapping rows into a ``copies`` count to avoid join fan-out.
    """
    metadata_cols = [column for column in raw.columns if column not in MONTHLY_HEADERS]
    # Parse the date in a separate step so that a downstream date filter skips parsing amounts for other months.
    dated = raw.select(
        "*",
        pushdown_barrier(
            {"bank_abn": cell_text("abn"), "parsed_period": panel_date("period")}
        ),
    )
    amounts = {
        f"parsed_{col}": to_number(col, AMOUNT_TYPE) for col in MONTHLY_AMOUNTS.values()
    }
    parsed = dated.select("*", pushdown_barrier(amounts))
    # The mapping grows with the number of institutions, so Spark broadcasts it only while it is small. Otherwise, only
    # the parsed columns that a job uses are shuffled, and adaptive query execution splits any partition skewed by an
    # institution repeatedly resubmitting its history.
    joined = parsed.join(
        mapping.withColumn("bank_abn", cell_text("bank_abn")), "bank_abn"
    )
    return _parse_and_split_rows(
        joined,
        [*metadata_cols, *mapping.columns],
        {"report_date": "period"},
        MONTHLY_AMOUNTS,
        allow_empty_text=False,
    )


def stage_bank_monthly(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the monthly balances of the mapped banks. The stored table also includes the source file and load time."""
    raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
        f"{data_dir}/raw_bank_monthly.parquet"
    )
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )
    rows = type_bank_monthly(raw, mapping).judged
    path = f"{warehouse or create_scratch_folder(spark)}/staging/stage_bank_monthly"
    return publish_table(rows, path, judged=True, strict=strict).drop(
        "source_file", "loaded_at"
    )


def type_bank_quarterly(raw: DataFrame, mapping: DataFrame) -> TypedRows:
    """Join raw quarterly rows to the mapping, parse dates, amounts and ratios, and label the capital framework."""
    metadata_cols = [
        column for column in raw.columns if column not in QUARTERLY_HEADERS
    ]
    dates = {f"parsed_{col}": panel_date(col) for col in QUARTERLY_DATES.values()}
    dated = raw.select("*", pushdown_barrier({"bank_abn": cell_text("abn"), **dates}))
    ratio_cols = {ratio: ratio for ratio in CAPITAL_RATIOS + LIQUIDITY_RATIOS}
    amounts = {
        f"parsed_{col}": to_number(col, AMOUNT_TYPE) for col in CAPITAL_AMOUNTS.values()
    }
    ratios = {f"parsed_{col}": to_number(col, RATIO_TYPE) for col in ratio_cols}
    parsed = dated.select("*", pushdown_barrier(amounts | ratios))

    joined = parsed.join(
        mapping.withColumn("bank_abn", cell_text("bank_abn")), "bank_abn"
    )
    accepted, rejected, flagged = _parse_and_split_rows(
        joined,
        [*metadata_cols, *mapping.columns],
        QUARTERLY_DATES,
        CAPITAL_AMOUNTS | ratio_cols,
    )
    framework = F.when(
        F.col("report_date") < FRAMEWORK_CHANGE, EARLIER_FRAMEWORK
    ).otherwise(CURRENT_FRAMEWORK)
    derived_cols = {"capital_framework": framework}
    return TypedRows(
        accepted.withColumns(derived_cols), rejected, flagged.withColumns(derived_cols)
    )


def stage_bank_quarterly(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the quarterly capital and liquidity figures of the mapped banks, with the ratios as published."""
    raw = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
        f"{data_dir}/raw_bank_quarterly.parquet"
    )
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )
    rows = type_bank_quarterly(raw, mapping).judged
    path = f"{warehouse or create_scratch_folder(spark)}/staging/stage_bank_quarterly"
    return publish_table(rows, path, judged=True, strict=strict).drop(
        "source_file", "loaded_at"
    )


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cell that causes a mapped bank row to be rejected, so that it can be corrected at the source.

    The reason is INVALID_DATE, BAD_NUMBER or, for an empty or whitespace-only monthly balance, EMPTY_AMOUNT.
    """
    raw_monthly = spark.read.schema(RAW_BANK_MONTHLY).parquet(
        f"{data_dir}/raw_bank_monthly.parquet"
    )
    raw_quarterly = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
        f"{data_dir}/raw_bank_quarterly.parquet"
    )
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )

    # Deduplicate the mapping on the join key so that a raw row is reported once even if it maps to several banks.
    deduped_mapping = mapping.withColumn(
        "bank_abn", cell_text("bank_abn")
    ).dropDuplicates(["bank_abn"])
    ratio_cols = CAPITAL_RATIOS + LIQUIDITY_RATIOS
    monthly = type_bank_monthly(raw_monthly, deduped_mapping).rejected.unpivot(
        "row_id", ["period", *MONTHLY_AMOUNTS.values()], "column_name", "raw_value"
    )
    quarterly = type_bank_quarterly(raw_quarterly, deduped_mapping).rejected.unpivot(
        "row_id",
        [*QUARTERLY_DATES.values(), *CAPITAL_AMOUNTS.values(), *ratio_cols],
        "column_name",
        "raw_value",
    )
    cells = monthly.withColumn("source", F.lit("monthly")).union(
        quarterly.withColumn("source", F.lit("quarterly"))
    )

    column = F.col("column_name")
    text = F.col("raw_value")
    number = F.when(column.isin(ratio_cols), to_number(text, RATIO_TYPE)).otherwise(
        to_number(text, AMOUNT_TYPE)
    )
    reason = (
        F.when(
            column.isin(*QUARTERLY_DATES.values()),
            F.when(panel_date(text).isNull(), "INVALID_DATE"),
        )
        .when(
            cell_text(text).isNull(),
            F.when(F.col("source") == "monthly", "EMPTY_AMOUNT"),
        )
        .when(number.isNull(), "BAD_NUMBER")
    )
    flagged = cells.filter(text.isNotNull()).select(
        "source", "row_id", column, text, pushdown_barrier({"reason": reason})
    )
    return flagged.filter(F.isnotnull("reason"))


# National rate and CPI sheets


def type_rates(raw: DataFrame) -> TypedRows:
    """Parse the three benchmark rates as percentages. Source dates are already month ends and are not adjusted."""
    rates = {f"parsed_{col}": to_number(col) for col in RATE_SERIES.values()}
    parsed = raw.select(
        "*", pushdown_barrier({"parsed_period_raw": sheet_date("period_raw"), **rates})
    )
    return _parse_and_split_rows(
        parsed, keep=[], dates={"report_date": "period_raw"}, numbers=RATE_SERIES
    )


def type_cpi_monthly(raw: DataFrame) -> TypedRows:
    """Parse the monthly CPI and its published changes, and normalize dates to month end."""
    metrics = {f"parsed_{col}": to_number(col) for col in CPI_MONTHLY_SERIES.values()}
    parsed = raw.select(
        "*",
        pushdown_barrier(
            {"parsed_period_raw": F.last_day(sheet_date("period_raw")), **metrics}
        ),
    )
    return _parse_and_split_rows(
        parsed, keep=[], dates={"report_date": "period_raw"}, numbers=CPI_MONTHLY_SERIES
    )


def type_cpi_quarterly(raw: DataFrame) -> TypedRows:
    """Parse the quarterly CPI and its published change.

    Dates are normalized to month end rather than quarter end so that a date in the wrong month remains detectable.
    """
    metrics = {f"parsed_{col}": to_number(col) for col in CPI_QUARTERLY_SERIES.values()}
    parsed = raw.select(
        "*",
        pushdown_barrier(
            {"parsed_period_raw": F.last_day(sheet_date("period_raw")), **metrics}
        ),
    )
    return _parse_and_split_rows(
        parsed,
        keep=[],
        dates={"report_date": "period_raw"},
        numbers=CPI_QUARTERLY_SERIES,
    )


# Raw schema and parsing function for each national sheet.
NATIONAL_SHEETS = {
    "rates": (RAW_RATES, type_rates),
    "cpi_monthly": (RAW_CPI_MONTHLY, type_cpi_monthly),
    "cpi_quarterly": (RAW_CPI_QUARTERLY, type_cpi_quarterly),
}


def stage_rates(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the full history of the cash rate target, the interbank rate and the bank bill rate.

    The history is not filtered to the bank reporting periods, and zero is a valid rate.
    """
    raw = spark.read.schema(RAW_RATES).parquet(f"{data_dir}/raw_rates.parquet")
    accepted, rejected, _ = type_rates(raw)
    path = f"{warehouse or create_scratch_folder(spark)}/staging/stage_rates"
    return publish_table(accepted, path, rejected=rejected, strict=strict)


def stage_cpi_monthly(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the national monthly CPI. Changes are kept as published, not recomputed, because the index is rounded."""
    raw = spark.read.schema(RAW_CPI_MONTHLY).parquet(
        f"{data_dir}/raw_cpi_monthly.parquet"
    )
    accepted, rejected, _ = type_cpi_monthly(raw)
    path = f"{warehouse or create_scratch_folder(spark)}/staging/stage_cpi_monthly"
    return publish_table(accepted, path, rejected=rejected, strict=strict)


def stage_cpi_quarterly(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the national quarterly CPI and its published change."""
    raw = spark.read.schema(RAW_CPI_QUARTERLY).parquet(
        f"{data_dir}/raw_cpi_quarterly.parquet"
    )
    accepted, rejected, _ = type_cpi_quarterly(raw)
    path = f"{warehouse or create_scratch_folder(spark)}/staging/stage_cpi_quarterly"
    return publish_table(accepted, path, rejected=rejected, strict=strict)


# Category CPI sheets


def extract_series_columns(detail: DataFrame) -> DataFrame:
    """Return one row per column that has a series id, with the category, place, metric and unit from its headers.

    Columns that share an id within a sheet all take their metadata from the leftmost one, ``first_column_no``.
    """
    header_rows = {
        "descriptions": DESCRIPTION_ROW,
        "units": UNIT_ROW,
        "ids": SERIES_ID_ROW,
    }
    row_no = F.col("row_no")
    headers = (
        detail.filter(row_no.isin(*header_rows.values()))
        .groupBy("workbook", "sheet")
        .agg(
            *[
                F.max(F.when(row_no == row, F.col("cells"))).alias(name)
                for name, row in header_rows.items()
            ]
        )
    )
    columns = headers.select(
        "*", F.posexplode("ids").alias("offset", "id_text")
    ).select(
        "workbook",
        "sheet",
        cell_text("id_text").alias("series_id"),
        (F.col("offset") + 1).alias("column_no"),
        F.get("descriptions", "offset").alias("description"),
        F.get("units", "offset").alias("unit"),
    )
    series_window = Window.partitionBy("workbook", "sheet", "series_id")
    series_metadata = columns.filter(
        (F.col("column_no") > 1) & F.isnotnull("series_id")
    ).withColumn(
        "leftmost",
        F.min(F.struct("column_no", "description", "unit")).over(series_window),
    )

    # Descriptions have the format "measure ; category ; place ;".
    measure, category, place = (
        cell_text(F.get(F.split("leftmost.description", ";"), index))
        for index in range(3)
    )
    metric = (
        F.when(measure == "Index", "cpi_index")
        .when(measure == "Quarterly change", "cpi_qoq_pct")
        .when(measure == "Contribution", "cpi_contribution_index_points")
    )
    return series_metadata.select(
        "workbook",
        "sheet",
        "series_id",
        "column_no",
        F.col("leftmost.column_no").alias("first_column_no"),
        category.alias("category_name"),
        place.alias("place"),
        metric.alias("metric"),
        cell_text("leftmost.unit").alias("unit"),
    )


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every CPI series once per sheet, with the category, place, metric and unit from its headers.

    Category names are not unique, so a series is always identified by its id.
    """
    detail = spark.read.schema(RAW_CPI_DETAIL).parquet(
        f"{data_dir}/raw_cpi_detail.parquet"
    )
    return (
        extract_series_columns(detail)
        .filter(F.col("column_no") == F.col("first_column_no"))
        .drop("first_column_no")
    )


def unpivot_detail(
    detail: DataFrame, columns: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the sheets to one row per data row and entry in ``columns``, with ``row_date`` and ``raw_value``.

    Each sheet's column metadata is collected into an array, bounded by the sheet width, and exploded after the join.
    This shuffles only the wide rows rather than the far more numerous cells. If ``columns`` lists a column more than
    once, ``per`` names the additional grouping keys that distinguish the entries.
    """
    group_keys = ["workbook", "sheet", *per]
    fields = [field for field in columns.columns if field not in group_keys]
    column_arrays = columns.groupBy(*group_keys).agg(
        F.collect_list(F.struct(*fields)).alias("sheet_columns")
    )

    # Replicate the column metadata per row block to spread a very long sheet over many tasks. Force a shuffle with a
    # sort-merge join, because the sheets compress so well that one file split holds too many cells for one task.
    row_no = F.col("row_no")
    rows = detail.filter(row_no > SERIES_ID_ROW).withColumn(
        "block", F.floor(row_no / ROWS_PER_BLOCK)
    )
    blocks = (
        rows.select("workbook", "sheet", "block")
        .distinct()
        .join(column_arrays, ["workbook", "sheet"])
    )
    date_text = F.get("cells", 0)
    return (
        rows.join(blocks.hint("merge"), ["workbook", "sheet", "block"])
        .select(
            "*",
            pushdown_barrier(
                {"date_text": date_text, "row_date": sheet_date(date_text)}
            ),
        )
        .select("*", F.inline("sheet_columns"))
        .withColumn("raw_value", F.get("cells", F.col("column_no") - 1))
        .drop("cells", "sheet_columns", "block")
    )


def parse_cpi_detail(detail: DataFrame) -> TypedRows:
    """Unpivot the wide sheets to one typed row per cell, keeping blanks and rejecting invalid cells individually."""
    columns = extract_series_columns(detail).drop("first_column_no", "place")
    parsed = unpivot_detail(detail, columns).select(
        "*",
        F.col("sheet").alias("source_sheet"),
        F.last_day("row_date").alias("parsed_date_text"),
        pushdown_barrier({"parsed_raw_value": to_number("raw_value")}),
    )
    series_cols = ["series_id", "category_name", "metric", "unit", "source_sheet"]
    accepted, rejected, flagged = _parse_and_split_rows(
        parsed,
        keep=["workbook", *series_cols, "row_no", "column_no"],
        dates={"report_date": "date_text"},
        numbers={"metric_value": "raw_value"},
    )
    output_cols = ["workbook", "report_date", *series_cols, "metric_value"]
    return TypedRows(
        accepted.select(*output_cols), rejected, flagged.select(*output_cols, REJECTION)
    )


def stage_cpi_detail(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Stage the category CPI sheets as one long-format table with series metadata, including null observations."""
    detail = spark.read.schema(RAW_CPI_DETAIL).parquet(
        f"{data_dir}/raw_cpi_detail.parquet"
    )
    path = f"{warehouse or create_scratch_folder(spark)}/staging/stage_cpi_detail"
    return publish_table(
        parse_cpi_detail(detail).judged, path, judged=True, strict=strict
    )
