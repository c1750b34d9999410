"""Data quality audits of the raw rate and CPI sheets: three national sheets and the wide per-location category sheets.

These read-only jobs run before staging and validate dates against the source conventions: month end for rates, month
start for monthly CPI, and the first day of the quarter's last month for quarterly CPI.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.conversions import (
    cell_text,
    pushdown_barrier,
    quarter_label_date,
    sheet_date,
    to_number,
)
from ledgerstar.layout import (
    BANK_MAPPING,
    CPI_MONTHLY_SERIES,
    CPI_QUARTERLY_SERIES,
    MONTH,
    QUARTER,
    RATE_SERIES,
    RAW_BANK_MONTHLY,
    RAW_BANK_QUARTERLY,
    RAW_CPI_DETAIL,
    RAW_CPI_MONTHLY,
    RAW_CPI_QUARTERLY,
    RAW_RATES,
    RELEASE,
    SERIES_REGISTER,
    SHEET_BLOCKS,
    SHEET_COLUMNS,
    Release,
)
from ledgerstar.operators.checks import (
    audit_calendar,
    build_check_report,
    profile_cells,
)
from ledgerstar.operators.publishing import create_scratch_folder
from ledgerstar.plans.staging import (
    SERIES_ID_ROW,
    unpivot_detail,
    extract_series_columns,
    type_bank_monthly,
    type_bank_quarterly,
    type_cpi_quarterly,
)

DATA_SHEETS = ["Data1", "Data2"]
NATIONAL_WORKBOOK = "national"
HEADLINE_CATEGORY = "All items"
# Headline metrics provided by each data sheet.
HEADLINE_METRICS = {
    "Data1": ["cpi_index", "cpi_qoq_pct"],
    "Data2": ["cpi_contribution_index_points"],
}


# National sheets


def series_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the actual and expected columns of the three national tables and every category sheet.

    Other jobs read with an explicit schema, which turns a missing column into nulls, so this job inspects the stored
    schema. A category sheet should have ``period_raw`` plus the series ids listed in the register. A table or sheet
    passes if it starts with ``period_raw`` and has exactly the expected columns, all strings, with no duplicates.
    """
    detail = spark.read.schema(RAW_CPI_DETAIL).parquet(
        f"{data_dir}/raw_cpi_detail.parquet"
    )
    register = spark.read.schema(SERIES_REGISTER).parquet(
        f"{data_dir}/series_register.parquet"
    )

    # Read cells only from the series id row; the other rows are only used to list the existing sheets.
    sheet_keys = ["workbook", "sheet"]
    date_cols = F.array(F.lit("period_raw"))
    id_cells = F.filter("cells", lambda _, offset: offset > 0)
    id_rows = detail.filter(F.col("row_no") == SERIES_ID_ROW).select(
        *sheet_keys,
        F.concat(date_cols, F.array_compact(F.transform(id_cells, cell_text))).alias(
            "stored"
        ),
    )
    candidate_schemas = (
        detail.select(*sheet_keys)
        .distinct()
        .withColumn("stored", date_cols)
        .union(id_rows)
    )
    actual_schemas = candidate_schemas.groupBy(*sheet_keys).agg(
        F.max("stored").alias("stored")
    )
    expected_schemas = (
        register.select(*sheet_keys, F.explode_outer("series_ids").alias("series_id"))
        .groupBy(*sheet_keys)
        .agg(F.collect_set("series_id").alias("declared"))
    )
    schemas = actual_schemas.join(expected_schemas, sheet_keys, "full").select(
        F.lit("raw_cpi_detail").alias("table_name"),
        *sheet_keys,
        F.coalesce("stored", F.array()).alias("stored"),
        F.concat(date_cols, F.coalesce("declared", F.array())).alias("declared"),
        F.lit(0).alias("non_text_columns"),
    )
    for table_name, expected_cols in SHEET_COLUMNS.items():
        table = spark.read.parquet(f"{data_dir}/{table_name}.parquet")
        schema_row = spark.range(1, numPartitions=1).select(
            F.lit(table_name).alias("table_name"),
            F.lit(table.columns).alias("stored"),
            F.lit(expected_cols).alias("declared"),
            F.lit(sum(dtype != "string" for _, dtype in table.dtypes)).alias(
                "non_text_columns"
            ),
        )
        schemas = schemas.unionByName(schema_row, allowMissingColumns=True)

    actual_cols = F.col("stored")
    first_column = F.get("stored", 0)
    duplicates = F.filter(
        actual_cols, lambda name, offset: F.array_position(actual_cols, name) <= offset
    )
    missing = F.array_except("declared", actual_cols)
    unexpected = F.array_except(actual_cols, "declared")
    issue_count = (
        F.size(missing)
        + F.size(unexpected)
        + F.size(duplicates)
        + F.col("non_text_columns")
    )
    return schemas.select(
        "table_name",
        *sheet_keys,
        F.size(actual_cols).alias("column_count"),
        "non_text_columns",
        F.size(F.array_distinct(duplicates)).alias("repeated_columns"),
        first_column.alias("first_column"),
        F.array_join(F.sort_array(missing), ",").alias("missing_columns"),
        F.array_join(F.sort_array(unexpected), ",").alias("unexpected_columns"),
        F.when((first_column == "period_raw") & (issue_count == 0), "PASS")
        .otherwise("FAIL")
        .alias("status"),
    )


def latest_national_rows(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Preview the latest observations of the three national sheets for a spot check against the publications.

    Returns one row per sheet row and series, with the source date and the value in its published unit. Rows with
    duplicate dates get separate positions, ordered by descending value. Blank or unparseable cells become null.
    """
    rates = spark.read.schema(RAW_RATES).parquet(f"{data_dir}/raw_rates.parquet")
    cpi_monthly = spark.read.schema(RAW_CPI_MONTHLY).parquet(
        f"{data_dir}/raw_cpi_monthly.parquet"
    )
    cpi_quarterly = spark.read.schema(RAW_CPI_QUARTERLY).parquet(
        f"{data_dir}/raw_cpi_quarterly.parquet"
    )

    sheets = [
        ("raw_rates", rates, RATE_SERIES),
        ("raw_cpi_monthly", cpi_monthly, CPI_MONTHLY_SERIES),
        ("raw_cpi_quarterly", cpi_quarterly, CPI_QUARTERLY_SERIES),
    ]
    previews = []
    for name, raw, metrics in sheets:
        value_cols = [
            to_number(raw_col).alias(metric) for metric, raw_col in metrics.items()
        ]
        latest_first = [
            F.desc_nulls_last(column) for column in ["source_date", *metrics]
        ]
        # An unpartitioned window is safe here because it runs after the limit.
        preview = (
            raw.select(sheet_date("period_raw").alias("source_date"), *value_cols)
            .dropna(subset="source_date")
            .orderBy(*latest_first)
            .limit(count)
            .withColumn("position", F.row_number().over(Window.orderBy(*latest_first)))
            .unpivot(["position", "source_date"], list(metrics), "metric", "value")
        )
        previews.append(
            preview.select(
                F.lit(name).alias("table_name"),
                "position",
                "metric",
                "source_date",
                "value",
            )
        )
    return reduce(DataFrame.unionByName, previews)


def audit_series_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the dates of the three national sheets for invalid values, incorrect period labels, duplicates and gaps.

    Returns one row per sheet. Bank rows are joined to these sheets on exact date, so any of these issues would drop or
    duplicate bank rows.
    """
    rates = spark.read.schema(RAW_RATES).parquet(f"{data_dir}/raw_rates.parquet")
    cpi_monthly = spark.read.schema(RAW_CPI_MONTHLY).parquet(
        f"{data_dir}/raw_cpi_monthly.parquet"
    )
    cpi_quarterly = spark.read.schema(RAW_CPI_QUARTERLY).parquet(
        f"{data_dir}/raw_cpi_quarterly.parquet"
    )

    sheets = [
        ("raw_rates", rates, MONTH, F.last_day("report_date")),
        ("raw_cpi_monthly", cpi_monthly, MONTH, F.trunc("report_date", "month")),
        (
            "raw_cpi_quarterly",
            cpi_quarterly,
            QUARTER,
            quarter_label_date("report_date"),
        ),
    ]
    audits = []
    for source, raw, grain, expected_date in sheets:
        audit = audit_calendar(
            raw.select(sheet_date("period_raw").alias("report_date")),
            grain,
            expected_date,
        )
        if grain == QUARTER:
            # The quarterly model requires CPI data, so a sheet with no quarters counts as a gap.
            audit = audit.fillna({"missing_periods": 1})
        audits.append(audit.withColumn("source", F.lit(source)))
    return reduce(DataFrame.unionByName, audits).select(
        "source",
        "row_count",
        "invalid_dates",
        "first_date",
        "last_date",
        "period_count",
        "bad_label_rows",
        "duplicate_periods",
        "missing_periods",
    )


def audit_series_values(
    spark: SparkSession, data_dir: str, release: Release = RELEASE
) -> DataFrame:
    """Profile the national series used by the model and validate their null patterns.

    A CPI series must be populated in exactly the expected periods. This detects a blank in the wrong period even when
    the total number of blanks is correct. Rates have no expected null pattern.
    """
    rates = spark.read.schema(RAW_RATES).parquet(f"{data_dir}/raw_rates.parquet")
    cpi_monthly = spark.read.schema(RAW_CPI_MONTHLY).parquet(
        f"{data_dir}/raw_cpi_monthly.parquet"
    )
    cpi_quarterly = spark.read.schema(RAW_CPI_QUARTERLY).parquet(
        f"{data_dir}/raw_cpi_quarterly.parquet"
    )

    sheets = [
        ("raw_rates", rates, RATE_SERIES),
        ("raw_cpi_monthly", cpi_monthly, CPI_MONTHLY_SERIES),
        ("raw_cpi_quarterly", cpi_quarterly, CPI_QUARTERLY_SERIES),
    ]
    # A zero-weight placeholder row keeps the series of an empty sheet in the result.
    placeholder_row = spark.range(1, numPartitions=1).select(F.lit(0).alias("weight"))
    unpivoted_sheets = [
        raw.withColumn("weight", F.lit(1))
        .unionByName(placeholder_row, allowMissingColumns=True)
        .unpivot(
            ["period_raw", "weight"], list(columns.values()), "series", "raw_value"
        )
        .withColumn("source", F.lit(source))
        for source, raw, columns in sheets
    ]
    cells = reduce(DataFrame.unionByName, unpivoted_sheets).select(
        "*",
        pushdown_barrier(
            {"row_date": sheet_date("period_raw"), "number": to_number("raw_value")}
        ),
    )

    row_date = F.col("row_date")
    series = F.col("series")
    is_value_expected = (
        F.when(series == "yoy_all", row_date >= release.cpi_yoy_start.replace(day=1))
        .when(series == "mom_all", row_date >= release.cpi_mom_start.replace(day=1))
        .when(
            series == "qoq_all", row_date != release.cpi_quarters.first.replace(day=1)
        )
        .otherwise(True)
    )
    violates_null_pattern = row_date.isNotNull() & (
        is_value_expected == cell_text("raw_value").isNull()
    )
    profile = profile_cells(
        cells,
        ["source", "series"],
        F.col("weight"),
        {"pattern_breaks": violates_null_pattern},
    )
    return profile.withColumn(
        "pattern_breaks",
        F.when(F.col("source") != "raw_rates", F.col("pattern_breaks")),
    )


def required_series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each national series' coverage of the months and quarters required by the staged bank rows.

    Returns one row per series and scope: bank months, bank quarters, and the three months of each bank quarter.
    Match counts are row counts, so they expose duplicates; required and unavailable counts are distinct periods.
    """
    raw_monthly = spark.read.schema(RAW_BANK_MONTHLY).parquet(
        f"{data_dir}/raw_bank_monthly.parquet"
    )
    raw_quarterly = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
        f"{data_dir}/raw_bank_quarterly.parquet"
    )
    mapping = (
        spark.read.schema(BANK_MAPPING)
        .parquet(f"{data_dir}/bank_mapping.parquet")
        .distinct()
    )
    rates = spark.read.schema(RAW_RATES).parquet(f"{data_dir}/raw_rates.parquet")
    cpi_monthly = spark.read.schema(RAW_CPI_MONTHLY).parquet(
        f"{data_dir}/raw_cpi_monthly.parquet"
    )
    cpi_quarterly = spark.read.schema(RAW_CPI_QUARTERLY).parquet(
        f"{data_dir}/raw_cpi_quarterly.parquet"
    )

    # Months are keyed by their first day and quarters by their label date. The null placeholder period is never
    # counted, but keeps scopes with no bank rows in the result.
    null_period = spark.range(1, numPartitions=1).select(F.lit(None).cast("date"))
    staged_monthly = type_bank_monthly(raw_monthly, mapping).accepted
    staged_quarterly = type_bank_quarterly(raw_quarterly, mapping).accepted
    months = (
        staged_monthly.select(F.trunc("report_date", "month").alias("period"))
        .union(null_period)
        .distinct()
    )
    quarters = (
        staged_quarterly.select(quarter_label_date("report_date").alias("label"))
        .union(null_period)
        .distinct()
    )

    # Each quarter requires its quarterly CPI, plus all three months to compute its average rates.
    scope_offsets = [
        ("bank_quarters", 0),
        *[("bank_quarter_months", month_offset) for month_offset in (-2, -1, 0)],
    ]
    scope_structs = [
        F.struct(
            F.lit(scope).alias("scope_name"),
            F.add_months("label", month_offset).alias("period"),
        )
        for scope, month_offset in scope_offsets
    ]
    scopes = quarters.select(F.inline(F.array(*scope_structs))).union(
        months.select(F.lit("bank_months"), "period")
    )
    is_quarterly = F.col("scope_name") == "bank_quarters"
    monthly_series = [*RATE_SERIES.values(), *CPI_MONTHLY_SERIES.values()]
    scope_series = F.when(
        is_quarterly, F.lit(list(CPI_QUARTERLY_SERIES.values()))
    ).otherwise(F.lit(monthly_series))
    required = scopes.select(
        "*", is_quarterly.alias("by_quarter"), F.explode(scope_series).alias("series")
    )

    sheets = [
        (rates, RATE_SERIES, False),
        (cpi_monthly, CPI_MONTHLY_SERIES, False),
        (cpi_quarterly, CPI_QUARTERLY_SERIES, True),
    ]
    unpivoted_sheets = [
        raw.unpivot(
            "period_raw", list(columns.values()), "series", "raw_value"
        ).withColumn("by_quarter", F.lit(flag))
        for raw, columns, flag in sheets
    ]
    row_date = sheet_date("period_raw")
    period = F.when(F.col("by_quarter"), row_date).otherwise(F.trunc(row_date, "month"))
    observed = (
        reduce(DataFrame.unionByName, unpivoted_sheets)
        .select(
            "by_quarter",
            "series",
            pushdown_barrier({"period": period, "number": to_number("raw_value")}),
        )
        .groupBy("by_quarter", "series", "period")
        .agg(
            F.count("*").alias("matched_rows"),
            F.count("number").alias("numeric_rows"),
            F.count_if(F.col("number") == 0).alias("zero_rows"),
        )
    )
    return (
        required.join(observed, ["by_quarter", "series", "period"], "left")
        .fillna(0)
        .groupBy("scope_name", "series")
        .agg(
            F.count("period").alias("required_periods"),
            *[
                F.sum(column).alias(column)
                for column in ["matched_rows", "numeric_rows", "zero_rows"]
            ],
            F.count_if(F.isnotnull("period") & (F.col("numeric_rows") == 0)).alias(
                "unavailable_periods"
            ),
        )
    )


# Category sheets


def detail_sheet_alignment(
    spark: SparkSession, data_dir: str, release: Release = RELEASE
) -> DataFrame:
    """Check that both data sheets of every CPI workbook cover the full quarterly calendar and have the same dates.

    One metric family spans both sheets, so they can only be combined if their rows align. Returns seven issue counts
    per sheet, even if the sheet is missing, and two cross-sheet counts for each workbook.
    """
    detail = spark.read.schema(RAW_CPI_DETAIL).parquet(
        f"{data_dir}/raw_cpi_detail.parquet"
    )

    # Header rows and other sheets are not counted, but keep their workbook in the result.
    is_data_row = F.col("row_no") > SERIES_ID_ROW
    date_counts = detail.groupBy(
        "workbook", sheet_date(F.get("cells", 0)).alias("day")
    ).agg(
        *[
            F.count_if(is_data_row & (F.col("sheet") == sheet)).alias(sheet)
            for sheet in DATA_SHEETS
        ]
    )
    sheet_dates = date_counts.unpivot(["workbook", "day"], DATA_SHEETS, "sheet", "rows")
    sheet_dates = sheet_dates.withColumn(
        "report_date", F.when(F.col("rows") > 0, F.col("day"))
    )
    calendars = audit_calendar(
        sheet_dates,
        QUARTER,
        quarter_label_date("report_date"),
        by=["workbook", "sheet"],
        weight=F.col("rows"),
    )

    expected_range = release.cpi_quarters
    start_matches = F.col("first_date").eqNullSafe(expected_range.first.replace(day=1))
    end_matches = F.col("last_date").eqNullSafe(expected_range.last.replace(day=1))
    sheet_issues = calendars.select(
        "workbook",
        F.col("sheet").alias("scope_name"),
        F.abs(F.col("row_count") - expected_range.periods).alias(
            "row_count_difference"
        ),
        F.abs(F.col("period_count") - expected_range.periods).alias(
            "quarter_count_difference"
        ),
        "invalid_dates",
        F.col("bad_label_rows").alias("non_quarter_label_rows"),
        F.col("duplicate_periods").alias("duplicate_quarter_groups"),
        F.coalesce("missing_periods", F.lit(1)).alias("missing_quarters_in_span"),
        (2 - start_matches.cast("bigint") - end_matches.cast("bigint")).alias(
            "endpoint_mismatches"
        ),
    )

    in_data1, in_data2 = (
        F.isnotnull("day") & (F.col(sheet) > 0) for sheet in DATA_SHEETS
    )
    cross_sheet_issues = date_counts.groupBy(
        "workbook", F.lit("Cross_sheet").alias("scope_name")
    ).agg(
        F.count_if(in_data1 & ~in_data2).alias("dates_only_in_data1"),
        F.count_if(in_data2 & ~in_data1).alias("dates_only_in_data2"),
    )
    scope_keys = ["workbook", "scope_name"]
    return sheet_issues.unpivot(
        scope_keys, None, "check_name", "issue_count"
    ).unionByName(
        cross_sheet_issues.unpivot(scope_keys, None, "check_name", "issue_count")
    )


def _map_columns_to_metrics(detail: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign a ``metric`` to each series column by position, using the column ranges in ``blocks``.

    The metric in the headers is ignored so that audits can detect shifted columns. Returns one row per column and
    distinct metric, even if blocks are duplicated or overlap. Columns outside every block get a null metric.
    """
    columns = (
        extract_series_columns(detail)
        .select("workbook", "sheet", "column_no", "series_id")
        .alias("columns")
    )
    in_block = (
        (F.col("columns.workbook") == F.col("blocks.workbook"))
        & (F.col("columns.sheet") == F.col("blocks.sheet"))
        & F.col("column_no").between(F.col("first_col"), F.col("last_col"))
    )
    joined = columns.join(blocks.distinct().alias("blocks"), in_block, "left")
    return joined.select("columns.*", "metric").distinct()


def detail_family_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile all category CPI cells per workbook and metric family.

    Blanks, signs and zeros mean different things for an index, a change and a contribution. Columns outside the
    configured sheet blocks are profiled as ``unassigned``.
    """
    detail = spark.read.schema(RAW_CPI_DETAIL).parquet(
        f"{data_dir}/raw_cpi_detail.parquet"
    )
    blocks = spark.read.schema(SHEET_BLOCKS).parquet(f"{data_dir}/sheet_blocks.parquet")

    column_metrics = _map_columns_to_metrics(detail, blocks).fillna(
        {"metric": "unassigned"}
    )
    cells = unpivot_detail(detail, column_metrics, per=["metric"])
    profile = profile_cells(
        cells.withColumn("number", to_number("raw_value")),
        by=["workbook", "metric", "series_id"],
    )
    count_cols = [
        "rows_checked",
        "missing_count",
        "cast_fail_count",
        "negative_count",
        "zero_count",
    ]
    return profile.groupBy("workbook", "metric").agg(
        F.count("*").alias("series_count"),
        *[F.sum(column).alias(column) for column in count_cols],
    )


def detail_register_audit(
    spark: SparkSession, data_dir: str, release: Release = RELEASE
) -> DataFrame:
    """Validate the metric family, coverage and null pattern of every category CPI series against the register.

    Series start at different dates, so the register is needed to distinguish expected blanks from missing data.
    Returns ten issue counts per workbook.
    """
    detail = spark.read.schema(RAW_CPI_DETAIL).parquet(
        f"{data_dir}/raw_cpi_detail.parquet"
    )
    register = spark.read.schema(SERIES_REGISTER).parquet(
        f"{data_dir}/series_register.parquet"
    )
    blocks = spark.read.schema(SHEET_BLOCKS).parquet(f"{data_dir}/sheet_blocks.parquet")

    keys = ["workbook", "sheet", "series_id"]
    spec_cols = ["metric", "expected_start", "expected_end", "expected_count"]
    specs = (
        register.withColumn("series_id", F.explode("series_ids"))
        .select(*keys, *spec_cols)
        .dropna()
        .distinct()
    )
    metric = F.col("metric")

    # One row per series spec and matching column; nulls on either side mark an unmatched row.
    column_metrics = _map_columns_to_metrics(detail, blocks).withColumnRenamed(
        "metric", "family"
    )
    is_registered = metric.isNotNull()
    has_column = F.isnotnull("column_no")
    matches = (
        specs.join(column_metrics, keys, "full")
        .groupBy(*keys, *spec_cols, "column_no")
        .agg(
            F.bool_or(
                F.when(is_registered & has_column, metric.eqNullSafe(F.col("family")))
            ).alias("in_family")
        )
    )
    # Materialize the matches (about one row per series, used twice) to scan the headers and register only once.
    matches_path = f"{create_scratch_folder(spark)}/matches"
    matches.write.parquet(matches_path)
    matches = spark.read.schema(matches.schema).parquet(matches_path)

    row_date = F.col("row_date")
    number = F.col("number")
    is_value_expected = row_date.between(F.col("expected_start"), F.col("expected_end"))
    observed = (
        unpivot_detail(
            detail,
            matches.filter(is_registered & has_column).drop("in_family"),
            per=spec_cols,
        )
        .withColumn("number", to_number("raw_value"))
        .groupBy(*keys, *spec_cols)
        .agg(
            F.count("*").alias("cell_count"),
            F.count(number).alias("number_count"),
            F.min(F.when(number.isNotNull(), row_date)).alias("first_date"),
            F.max(F.when(number.isNotNull(), row_date)).alias("last_date"),
            F.count_if(
                is_value_expected == (number.isNull() & cell_text("raw_value").isNull())
            ).alias("misplaced"),
            F.count_if((metric == "cpi_index") & (number <= 0)).alias("nonpositive"),
            F.count_if(
                (metric == "cpi_contribution_index_points") & (number < 0)
            ).alias("negative"),
        )
    )
    comparison = (
        matches.groupBy(*keys, *spec_cols)
        .agg(
            F.count("column_no").alias("column_count"),
            F.bool_and("in_family").alias("in_family"),
        )
        .join(observed, [*keys, *spec_cols], "left")
    )

    expectations = {
        "series_row_count_mismatches": F.col("cell_count").eqNullSafe(
            release.cpi_quarters.periods
        ),
        "series_numeric_count_mismatches": F.col("number_count").eqNullSafe(
            F.col("expected_count")
        ),
        "series_first_date_mismatches": F.col("first_date").eqNullSafe(
            F.col("expected_start")
        ),
        "series_last_date_mismatches": F.col("last_date").eqNullSafe(
            F.col("expected_end")
        ),
    }
    all_workbooks = detail.select("workbook").union(register.select("workbook"))
    issues = (
        comparison.unionByName(all_workbooks, allowMissingColumns=True)
        .groupBy("workbook")
        .agg(
            F.count_if(F.col("column_count") == 0).alias("missing_series_columns"),
            F.sum(F.when(~is_registered, F.col("column_count"))).alias(
                "unexpected_series_columns"
            ),
            F.count_if(~F.col("in_family")).alias("series_family_mismatches"),
            *[
                F.count_if(is_registered & ~condition).alias(check)
                for check, condition in expectations.items()
            ],
            F.sum("misplaced").alias("unexpected_null_pattern_cells"),
            F.sum("nonpositive").alias("nonpositive_index_cells"),
            F.sum("negative").alias("negative_contribution_cells"),
        )
    )
    return issues.fillna(0).unpivot("workbook", None, "check_name", "issue_count")


def detail_required_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the CPI cells available in the bank reporting quarters, per workbook and metric family.

    A series is available in a quarter if it has a numeric value on that quarter's label date.
    """
    detail = spark.read.schema(RAW_CPI_DETAIL).parquet(
        f"{data_dir}/raw_cpi_detail.parquet"
    )
    blocks = spark.read.schema(SHEET_BLOCKS).parquet(f"{data_dir}/sheet_blocks.parquet")
    raw = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
        f"{data_dir}/raw_bank_quarterly.parquet"
    )
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )

    staged = type_bank_quarterly(raw, mapping.distinct()).accepted
    # Safe to collect: valid dates span fewer than 33,000 quarters, regardless of the panel size.
    quarters = [
        label
        for (label,) in staged.select(quarter_label_date("report_date"))
        .dropna()
        .distinct()
        .collect()
    ]
    required_rows = detail.filter(sheet_date(F.get("cells", 0)).isin(quarters))

    column_metrics = _map_columns_to_metrics(detail, blocks).fillna(
        {"metric": "unassigned"}
    )
    cell_counts = (
        unpivot_detail(required_rows, column_metrics.drop("series_id"), per=["metric"])
        .groupBy("workbook", "metric", "sheet", "column_no", "row_date")
        .agg(
            F.count("*").alias("cells"),
            F.count(to_number("raw_value")).alias("numbers"),
        )
    )
    coverage = (
        cell_counts.unionByName(column_metrics, allowMissingColumns=True)
        .groupBy("workbook", "metric")
        .agg(
            F.count("series_id").alias("series_count"),
            F.sum("cells").alias("matched_cells"),
            F.sum("numbers").alias("numeric_cells"),
            F.count_if(F.col("numbers") > 0).alias("available_cells"),
        )
        .fillna(0)
        .withColumn("required_cells", F.col("series_count") * len(quarters))
    )
    return coverage.select(
        "workbook",
        "metric",
        "series_count",
        "required_cells",
        "matched_cells",
        "numeric_cells",
        (F.col("required_cells") - F.col("available_cells")).alias("unavailable_cells"),
    )


def _extract_headline_rows(detail: DataFrame) -> DataFrame:
    """Return the data rows with their ``row_date`` and the value of each metric's leftmost all-items column.

    The value is null if the cell is blank or unparseable, or if the sheet has no such column.
    """
    metrics = [metric for sheet in DATA_SHEETS for metric in HEADLINE_METRICS[sheet]]
    # A struct join key forces a separate shuffle of the offsets, which Spark needs to split a skewed sheet partition.
    sheet_key = F.struct("workbook", "sheet")
    offsets = (
        extract_series_columns(detail)
        .filter(F.col("category_name") == HEADLINE_CATEGORY)
        .groupBy("workbook", "sheet")
        .agg(
            *[
                F.min(F.when(F.col("metric") == metric, F.col("column_no") - 1)).alias(
                    metric
                )
                for metric in metrics
            ]
        )
        .select(sheet_key.alias("sheet_key"), *metrics)
    )
    rows = detail.filter(F.col("row_no") > SERIES_ID_ROW).join(
        offsets, sheet_key == F.col("sheet_key"), "left"
    )
    value_cols = [to_number(F.get("cells", metric)).alias(metric) for metric in metrics]
    return rows.select(
        "workbook",
        "sheet",
        pushdown_barrier({"row_date": sheet_date(F.get("cells", 0))}),
        *value_cols,
    )


def headline_cross_check(
    spark: SparkSession, data_dir: str, release: Release = RELEASE
) -> DataFrame:
    """Reconcile the national category workbook with the headline CPI publication by quarter.

    Both contain the all-items index and its change, so a mismatch means that they come from different releases or
    that one was parsed incorrectly.
    """
    detail = spark.read.schema(RAW_CPI_DETAIL).parquet(
        f"{data_dir}/raw_cpi_detail.parquet"
    )
    raw_cpi = spark.read.schema(RAW_CPI_QUARTERLY).parquet(
        f"{data_dir}/raw_cpi_quarterly.parquet"
    )

    national = detail.filter(
        (F.col("workbook") == NATIONAL_WORKBOOK) & (F.col("sheet") == "Data1")
    )
    row_date = F.col("row_date")
    detail_cpi = _extract_headline_rows(national).select(
        F.when(row_date == quarter_label_date(row_date), F.last_day(row_date)).alias(
            "report_date"
        ),
        *CPI_QUARTERLY_SERIES,
        F.lit(True).alias("is_detail"),
    )
    headline_cpi = type_cpi_quarterly(raw_cpi).accepted.withColumn(
        "is_detail", F.lit(False)
    )

    # Count rows by quarter, and by quarter and value. Multiplying the two sides' counts gives the number of total
    # and matching pairs without a many-to-many join on duplicate quarters.
    group_counts = (
        detail_cpi.unionByName(headline_cpi)
        .withColumn("quarter", F.lit(0))
        .unpivot(
            ["report_date", "is_detail"],
            ["quarter", *CPI_QUARTERLY_SERIES],
            "compared",
            "value",
        )
        .groupBy("report_date", "compared", "value")
        .agg(
            F.count_if("is_detail").alias("detail_rows"),
            F.count_if(~F.col("is_detail")).alias("headline_rows"),
        )
    )
    detail_rows = F.col("detail_rows")
    headline_rows = F.col("headline_rows")
    compared_field = F.col("compared")
    pair_count = F.when(
        F.isnotnull("report_date"), detail_rows * headline_rows
    ).otherwise(0)
    is_unmatched = (compared_field == "quarter") & (pair_count == 0)
    total_pairs = F.sum(F.when(compared_field == "quarter", pair_count))
    counts = group_counts.agg(
        total_pairs.alias("matched_quarters"),
        F.sum(F.when(is_unmatched, headline_rows)).alias("rows_missing_in_detail"),
        F.sum(F.when(is_unmatched, detail_rows)).alias("rows_missing_in_headline"),
        (total_pairs - F.sum(F.when(compared_field == "cpi_index", pair_count))).alias(
            "index_mismatch_rows"
        ),
        (
            total_pairs - F.sum(F.when(compared_field == "cpi_qoq_pct", pair_count))
        ).alias("qoq_mismatch_rows"),
    )
    return build_check_report(
        counts.fillna(0),
        expected={"matched_quarters": F.lit(release.cpi_quarters.periods)},
    )


def latest_headline_rows(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Join the two data sheets of every CPI workbook and return its headline metrics for the latest dates.

    Intended as a spot check against the publication. Duplicate dates are preserved, and a date missing from one sheet
    has nulls for that sheet's metrics.
    """
    detail = spark.read.schema(RAW_CPI_DETAIL).parquet(
        f"{data_dir}/raw_cpi_detail.parquet"
    )

    # The headline rows are reused below, so materialize them to avoid rescanning the wide sheets.
    sheet = F.col("sheet")
    path = f"{create_scratch_folder(spark)}/headlines"
    rows = _extract_headline_rows(detail.filter(sheet.isin(DATA_SHEETS))).filter(
        F.isnotnull("row_date")
    )
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)

    join_keys = ["workbook", "row_date"]
    latest_dates = (
        rows.groupBy(*join_keys)
        .agg(*[F.bool_or(sheet == name).alias(name) for name in DATA_SHEETS])
        .withColumn(
            "recency",
            F.row_number().over(
                Window.partitionBy("workbook").orderBy(F.desc("row_date"))
            ),
        )
        .filter(F.col("recency") <= count)
    )
    # Add a placeholder row for each date missing from a sheet so that an inner join can be used. If a date is heavily
    # duplicated, Spark can split the skewed partition on either side of an inner join, but not a full outer join.
    data1_rows, data2_rows = (
        rows.filter(sheet == name)
        .join(latest_dates, join_keys)
        .unionByName(latest_dates.filter(~F.col(name)), allowMissingColumns=True)
        .select(*join_keys, "recency", *HEADLINE_METRICS[name])
        for name in DATA_SHEETS
    )
    return data1_rows.join(data2_rows, [*join_keys, "recency"]).withColumnRenamed(
        "row_date", "source_quarter"
    )
