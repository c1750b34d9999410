"""Data quality checks on the staging tables, and dry runs of the joins used to build the facts.

These jobs run between staging and the star schema, and show what a fact load would quarantine before it is
attempted. Each reads the staging tables stored in ``warehouse``. Without one, it parses the raw tables, and each
bank row is weighted by ``copies``, the number of identical mapping rows that match it.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.conversions import cell_text, period_end, period_number
from ledgerstar.layout import (
    BANK_KEY,
    BANK_MAPPING,
    CAPITAL_AMOUNTS,
    CAPITAL_RATIOS,
    MONTH,
    MONTHLY_AMOUNTS,
    QUARTER,
    RATE_MEANS,
    RATE_SERIES,
    RAW_BANK_MONTHLY,
    RAW_BANK_QUARTERLY,
    RAW_CPI_DETAIL,
    RAW_CPI_MONTHLY,
    RAW_CPI_QUARTERLY,
    RAW_RATES,
    RELEASE,
    Release,
)
from ledgerstar.operators.checks import audit_calendar, build_check_report, count_issues
from ledgerstar.operators.mart import Mart
from ledgerstar.operators.publishing import read_table, stored
from ledgerstar.operators.sieves import KeySieve
from ledgerstar.plans.facts import build_calendar, quarterly_rate_means
from ledgerstar.plans.staging import (
    type_bank_monthly,
    type_bank_quarterly,
    parse_cpi_detail,
    type_cpi_monthly,
    type_cpi_quarterly,
    type_rates,
)

# Single-table checks


def liquidity_checks(release: Release) -> tuple[dict[str, Column], dict[str, Column]]:
    """Return the check conditions for quarterly liquidity ratios, and the expected counts where these are nonzero.

    The banks under analysis report coverage and stable funding ratios from ``release.liquidity_start``, and never the
    minimum holdings ratio. The ``all_rows`` and ``early_rows`` conditions only provide the expected counts.
    """
    is_before_start = F.col("report_date") < release.liquidity_start
    lcr_missing = F.isnull("lcr_ratio")
    nsfr_missing = F.isnull("nsfr_ratio")
    conditions = {
        "all_rows": F.lit(True),
        "early_rows": is_before_start,
        "lcr_missing_rows": lcr_missing,
        "nsfr_missing_rows": nsfr_missing,
        "mlh_missing_rows": F.isnull("mlh_ratio"),
        "unexpected_liquidity_pattern_rows": (lcr_missing != is_before_start)
        | (nsfr_missing != is_before_start),
    }
    expected = {
        "lcr_missing_rows": F.col("early_rows"),
        "nsfr_missing_rows": F.col("early_rows"),
        "mlh_missing_rows": F.col("all_rows"),
    }
    return conditions, expected


def check_stage_banks(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Run the key, completeness and liquidity checks on both staged bank tables.

    Returns one row per table and check. A fact load would quarantine the duplicate keys and incomplete rows.
    """
    if warehouse:
        mart = Mart(spark, warehouse)
        monthly = mart.staged("stage_bank_monthly")
        quarterly = mart.staged("stage_bank_quarterly")
    else:
        raw_monthly = spark.read.schema(RAW_BANK_MONTHLY).parquet(
            f"{data_dir}/raw_bank_monthly.parquet"
        )
        raw_quarterly = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
            f"{data_dir}/raw_bank_quarterly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        banks = mapping.groupBy(*mapping.columns).agg(F.count("*").alias("copies"))
        monthly = type_bank_monthly(raw_monthly, banks).accepted
        quarterly = type_bank_quarterly(raw_quarterly, banks).accepted

    missing_key = cell_text("bank_code").isNull() | F.isnull("report_date")
    monthly_issues = {
        "missing_key_rows": missing_key,
        "missing_amount_rows": reduce(or_, map(F.isnull, MONTHLY_AMOUNTS)),
    }
    monthly_counts = count_issues(
        monthly, BANK_KEY, monthly_issues, weight=F.col("copies")
    )
    monthly_report = build_check_report(monthly_counts, keep=["row_count"])

    liquidity_conditions, expected = liquidity_checks(release)
    quarterly_issues = {
        "missing_key_rows": missing_key | F.isnull("entity_quarter_end"),
        "missing_capital_rows": reduce(
            or_, map(F.isnull, [*CAPITAL_AMOUNTS, *CAPITAL_RATIOS])
        ),
        **liquidity_conditions,
    }
    quarterly_counts = count_issues(
        quarterly, BANK_KEY, quarterly_issues, weight=F.col("copies")
    )
    quarterly_report = build_check_report(
        quarterly_counts,
        keep=["row_count", "all_rows", "early_rows"],
        expected=expected,
    )

    columns = ["check_name", "actual_count", "expected_count", "status"]
    return monthly_report.select(
        F.lit("stage_bank_monthly").alias("table_name"), *columns
    ).unionByName(
        quarterly_report.select(
            F.lit("stage_bank_quarterly").alias("table_name"), *columns
        )
    )


def check_stage_series(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Run the calendar, sign and missing-value checks on the staged rates and national CPI tables.

    Missing, negative and zero values are also reported as informational counts, because many are legitimate: prices
    can fall, and some series start later than others.
    """
    if warehouse:
        mart = Mart(spark, warehouse)
        rates = mart.staged("stage_rates")
        cpi_monthly = mart.staged("stage_cpi_monthly")
        cpi_quarterly = mart.staged("stage_cpi_quarterly")
    else:
        raw_rates = spark.read.schema(RAW_RATES).parquet(
            f"{data_dir}/raw_rates.parquet"
        )
        raw_cpi_monthly = spark.read.schema(RAW_CPI_MONTHLY).parquet(
            f"{data_dir}/raw_cpi_monthly.parquet"
        )
        raw_cpi_quarterly = spark.read.schema(RAW_CPI_QUARTERLY).parquet(
            f"{data_dir}/raw_cpi_quarterly.parquet"
        )
        rates = type_rates(raw_rates).accepted
        cpi_monthly = type_cpi_monthly(raw_cpi_monthly).accepted
        cpi_quarterly = type_cpi_quarterly(raw_cpi_quarterly).accepted

    report_date = F.col("report_date")
    rate_rules = {"negative_rate_rows": F.least(*RATE_SERIES) < 0}
    monthly_rules = {
        "nonpositive_index_rows": F.col("cpi_index") <= 0,
        "unexpected_null_pattern_rows": (
            F.isnull("cpi_yoy_pct") != (report_date < release.cpi_yoy_start)
        )
        | (F.isnull("cpi_mom_pct") != (report_date < release.cpi_mom_start)),
    }
    quarterly_rules = {
        "nonpositive_index_rows": F.col("cpi_index") <= 0,
        "unexpected_null_pattern_rows": F.isnull("cpi_qoq_pct")
        != (report_date == release.cpi_quarters.first),
    }
    tables = [
        ("stage_rates", rates, MONTH, rate_rules),
        ("stage_cpi_monthly", cpi_monthly, MONTH, monthly_rules),
        ("stage_cpi_quarterly", cpi_quarterly, QUARTER, quarterly_rules),
    ]

    reports = []
    for name, staged, grain, rules in tables:
        info_checks = {}
        for series in staged.drop("report_date").columns:
            info_checks[f"{series}_missing"] = F.isnull(series)
            info_checks[f"{series}_negative"] = F.col(series) < 0
            info_checks[f"{series}_zero"] = F.col(series) == 0
        counts = audit_calendar(
            staged,
            grain,
            period_end(report_date, grain),
            conditions=rules | info_checks,
        ).select(
            F.lit(name).alias("table_name"),
            F.col("duplicate_periods").alias("duplicate_period_keys"),
            F.col("invalid_dates").alias("missing_date_rows"),
            F.col("bad_label_rows").alias("non_period_end_rows"),
            F.coalesce("missing_periods", F.lit(1 if grain == QUARTER else None)).alias(
                "missing_periods_in_span"
            ),
            *rules,
            *info_checks,
        )
        reports.append(
            build_check_report(
                counts, keep=["table_name"], informational=list(info_checks)
            )
        )
    return reduce(DataFrame.unionByName, reports).drop("expected_count")


def check_stage_cpi_detail(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Run the key, metadata, calendar and sign checks on the long-format CPI category table, per workbook.

    Every series should have one row for each quarter of the release, and a valid combination of metric, unit and sheet.
    Counts of missing values and negative or zero price changes are informational only.
    """
    if warehouse:
        mart = Mart(spark, warehouse)
        staged = mart.staged("stage_cpi_detail")
    else:
        raw_cpi_detail = spark.read.schema(RAW_CPI_DETAIL).parquet(
            f"{data_dir}/raw_cpi_detail.parquet"
        )
        staged = parse_cpi_detail(raw_cpi_detail).accepted

    report_date = F.col("report_date")
    value = F.col("metric_value")
    unit = F.col("unit")
    sheet = F.col("source_sheet")
    is_index = F.col("metric") == "cpi_index"
    is_change = F.col("metric") == "cpi_qoq_pct"
    is_contribution = F.col("metric") == "cpi_contribution_index_points"
    has_valid_metadata = (
        (is_index & (unit == "Index Numbers") & (sheet == "Data1"))
        | (is_change & (unit == "Percent") & sheet.isin("Data1", "Data2"))
        | (is_contribution & (unit == "Index Points") & (sheet == "Data2"))
    )
    rules = {
        "missing_key_rows": report_date.isNull(),
        "missing_metadata_rows": F.isnull("category_name")
        | F.isnull("metric")
        | unit.isNull(),
        "non_quarter_end_rows": report_date != period_end(report_date, QUARTER),
        "nonpositive_index_values": is_index & (value <= 0),
        "negative_contribution_values": is_contribution & (value < 0),
        "invalid_metric_unit_rows": ~F.coalesce(has_valid_metadata, F.lit(False)),
    }
    info_checks = {
        "cpi_index_missing": is_index & value.isNull(),
        "cpi_qoq_missing": is_change & value.isNull(),
        "cpi_contribution_missing": is_contribution & value.isNull(),
        "cpi_qoq_negative": is_change & (value < 0),
        "cpi_qoq_zero": is_change & (value == 0),
    }
    conditions = rules | info_checks
    totals = [F.sum(check).alias(check) for check in conditions]

    quarter_stats = staged.groupBy(
        "workbook", "series_id", period_number(report_date, QUARTER).alias("quarter_no")
    ).agg(
        F.count("*").alias("cells"),
        F.min(report_date).alias("first_date"),
        F.max(report_date).alias("last_date"),
        *[
            F.count_if(condition).alias(check)
            for check, condition in conditions.items()
        ],
    )
    span = release.cpi_quarters
    has_complete_calendar = (
        (F.sum("cells") == span.periods)
        & (F.count("quarter_no") == span.periods)
        & (F.min("first_date") == span.first)
        & (F.max("last_date") == span.last)
    )
    series_stats = quarter_stats.groupBy("workbook", "series_id").agg(
        F.count_if(F.col("cells") > 1).alias("repeated_quarters"),
        has_complete_calendar.alias("whole_calendar"),
        *totals,
    )
    counts = series_stats.groupBy("workbook").agg(
        F.sum("repeated_quarters").alias("duplicate_series_quarter_keys"),
        F.count_if(~F.col("whole_calendar")).alias("series_calendar_mismatches"),
        *totals,
    )
    return build_check_report(
        counts, keep=["workbook"], informational=list(info_checks)
    ).drop("expected_count")


def _count_key_issues(table: DataFrame, entity: Sequence[str], grain: int) -> DataFrame:
    """Summarize row count, date coverage, and duplicate and invalid (``entity``, date) keys in a single row."""
    report_date = F.col("report_date")
    row_count = F.col("rows")
    is_invalid = report_date.isNull() | (report_date != period_end(report_date, grain))
    if "bank_code" in entity:
        is_invalid |= cell_text("bank_code").isNull()
    row_weight = F.col("copies") if "copies" in table.columns else F.lit(1)
    key_counts = table.groupBy(*entity, report_date).agg(
        F.sum(row_weight).alias("rows")
    )
    return key_counts.agg(
        F.sum(row_count).alias("row_count"),
        F.count_distinct(report_date).alias("period_count"),
        F.min(report_date).alias("first_date"),
        F.max(report_date).alias("last_date"),
        F.count_if(row_count > 1).alias("duplicate_key_groups"),
        F.sum(F.when(is_invalid, row_count)).alias("invalid_key_rows"),
    )


def _count_series_key_issues(
    table: DataFrame, series: Sequence[str], grain: int
) -> DataFrame:
    """Compute the ``_count_key_issues`` summary for long-format series without shuffling every observation.

    Each series' dates are encoded as bitmaps, one per block of 64 periods and day offset from the period end. A
    block has duplicate keys if and only if it has more rows than set bits; only then are its keys counted individually.
    """
    report_date = F.col("report_date")
    row_count = F.col("rows")
    period = period_number(report_date, grain).cast("int")
    block_key = {
        "days_early": F.datediff(period_end(report_date, grain), report_date),
        "block": F.shiftright(period, 6),
    }
    row_weight = F.col("copies") if "copies" in table.columns else F.lit(1)
    observations = table.select(
        *series, report_date, row_weight.alias("rows")
    ).withColumns(block_key)
    period_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), period.bitwiseAND(63)
    )
    blocks = stored(
        observations.groupBy(*series, *block_key).agg(
            F.sum(row_count).alias("rows"),
            F.bit_or(period_bit).alias("periods"),
            F.min(report_date).alias("first_date"),
            F.max(report_date).alias("last_date"),
        )
    )

    # Rows with a null date set no bit and share a single key.
    duplicate_blocks = blocks.filter(
        row_count > F.greatest(F.bit_count("periods"), F.lit(1))
    ).select(*series, "block")
    candidates = (
        observations.limit(0)
        if duplicate_blocks.isEmpty()
        else KeySieve(duplicate_blocks).split(observations)[0]
    )
    key_flags = candidates.groupBy(*series, report_date).agg(
        (F.sum(row_count) > 1).alias("is_repeated")
    )

    date_bounds = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    block_totals = blocks.groupBy(*block_key).agg(
        F.sum(row_count).alias("rows"),
        F.bit_or("periods").alias("periods"),
        *date_bounds,
    )
    return block_totals.unionByName(key_flags, allowMissingColumns=True).agg(
        F.sum(row_count).alias("row_count"),
        F.sum(F.bit_count("periods")).alias("period_count"),
        *date_bounds,
        F.count_if("is_repeated").alias("duplicate_key_groups"),
        F.sum(F.when(~F.col("days_early").eqNullSafe(0), row_count)).alias(
            "invalid_key_rows"
        ),
    )


def grain_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Validate the keys, period labels and date coverage of all six staging tables before any fact is built.

    Returns one row per table. A table passes if its keys are unique and valid and its dates exactly match the release.
    """
    expectations = {
        "stage_bank_monthly": (["bank_code"], release.bank_months),
        "stage_bank_quarterly": (["bank_code"], release.bank_quarters),
        "stage_rates": ([], release.rate_months),
        "stage_cpi_monthly": ([], release.cpi_months),
        "stage_cpi_quarterly": ([], release.cpi_quarters),
        "stage_cpi_detail": (["workbook", "series_id"], release.cpi_quarters),
    }
    if warehouse:
        mart = Mart(spark, warehouse)
        staged = {name: mart.staged(name) for name in expectations}
    else:
        raw_monthly = spark.read.schema(RAW_BANK_MONTHLY).parquet(
            f"{data_dir}/raw_bank_monthly.parquet"
        )
        raw_quarterly = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
            f"{data_dir}/raw_bank_quarterly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        raw_rates = spark.read.schema(RAW_RATES).parquet(
            f"{data_dir}/raw_rates.parquet"
        )
        raw_cpi_monthly = spark.read.schema(RAW_CPI_MONTHLY).parquet(
            f"{data_dir}/raw_cpi_monthly.parquet"
        )
        raw_cpi_quarterly = spark.read.schema(RAW_CPI_QUARTERLY).parquet(
            f"{data_dir}/raw_cpi_quarterly.parquet"
        )
        raw_cpi_detail = spark.read.schema(RAW_CPI_DETAIL).parquet(
            f"{data_dir}/raw_cpi_detail.parquet"
        )
        banks = mapping.groupBy(*mapping.columns).agg(F.count("*").alias("copies"))
        staged = {
            "stage_bank_monthly": type_bank_monthly(raw_monthly, banks).accepted,
            "stage_bank_quarterly": type_bank_quarterly(raw_quarterly, banks).accepted,
            "stage_rates": type_rates(raw_rates).accepted,
            "stage_cpi_monthly": type_cpi_monthly(raw_cpi_monthly).accepted,
            "stage_cpi_quarterly": type_cpi_quarterly(raw_cpi_quarterly).accepted,
            "stage_cpi_detail": parse_cpi_detail(raw_cpi_detail).accepted,
        }

    reports = []
    for name, table in staged.items():
        entity, span = expectations[name]
        count_key_issues = (
            _count_series_key_issues if "series_id" in entity else _count_key_issues
        )
        summary = (
            count_key_issues(table, entity, span.grain)
            .select(F.lit(name).alias("input_name"), "*")
            .fillna(0)
        )
        # With valid keys every date is a period end, so a matching period count and date bounds rule out gaps.
        is_valid = (
            (F.greatest("duplicate_key_groups", "invalid_key_rows") == 0)
            & (F.col("period_count") == span.periods)
            & (F.col("first_date") == span.first)
            & (F.col("last_date") == span.last)
        )
        reports.append(
            summary.withColumn("status", F.when(is_valid, "PASS").otherwise("FAIL"))
        )
    return reduce(DataFrame.unionByName, reports)


# Join dry runs


def _profile_join_cardinality(
    bank: DataFrame,
    rates: DataFrame,
    cpi: DataFrame,
    rate_columns: Sequence[str],
    cpi_null_checks: Mapping[str, str],
) -> DataFrame:
    """Compute, per staged bank date, the row counts that left joins to ``rates`` and ``cpi`` on date would produce.

    To detect fan-out without materializing it, each side is aggregated to counts per date and the counts are
    multiplied. ``cpi_null_checks`` maps each check name to the CPI column whose nulls it counts.
    """
    bank_counts = (
        bank.groupBy(*BANK_KEY)
        .agg(F.sum("copies").alias("rows"))
        .groupBy("report_date")
        .agg(
            F.sum("rows").alias("bank_rows"),
            F.count("*").alias("bank_keys"),
            F.count_if(F.col("rows") > 1).alias("repeated_keys"),
        )
    )
    rate_counts = rates.groupBy("report_date").agg(
        F.count("*").alias("rate_rows"),
        F.count_if(reduce(or_, map(F.isnull, rate_columns))).alias("null_rate_rows"),
    )
    cpi_counts = cpi.groupBy("report_date").agg(
        F.count("*").alias("price_rows"),
        *[
            F.count_if(F.isnull(column)).alias(f"null_{column}")
            for column in cpi_null_checks.values()
        ],
    )
    joined_counts = bank_counts.join(rate_counts, "report_date", "left").join(
        cpi_counts, "report_date", "left"
    )

    # In a left join, an unmatched side contributes one row of nulls.
    one = F.lit(1)
    bank_rows = F.col("bank_rows")
    rate_rows = F.coalesce("rate_rows", one)
    cpi_rows = F.coalesce("price_rows", one)
    duplicate_keys = F.when(rate_rows * cpi_rows > 1, F.col("bank_keys")).otherwise(
        F.col("repeated_keys")
    )
    return joined_counts.select(
        "report_date",
        bank_rows.alias("bank_rows_before"),
        (bank_rows * rate_rows * cpi_rows).alias("bank_rows_after"),
        duplicate_keys.alias("duplicate_joined_keys"),
        F.when(F.isnull("rate_rows"), bank_rows * cpi_rows).alias(
            "unmatched_rate_rows"
        ),
        (bank_rows * F.coalesce("null_rate_rows", one) * cpi_rows).alias(
            "missing_rate_value_rows"
        ),
        F.when(F.isnull("price_rows"), bank_rows * rate_rows).alias(
            "unmatched_cpi_rows"
        ),
        *[
            (bank_rows * rate_rows * F.coalesce(f"null_{column}", one)).alias(check)
            for check, column in cpi_null_checks.items()
        ],
    )


def trial_join_monthly(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Dry-run the monthly bank-to-macro joins on staging to detect fan-out and unmatched rows before building facts.

    Bank rows dated before the start of a CPI series are expected to have no value for it.
    """
    if warehouse:
        mart = Mart(spark, warehouse)
        bank = mart.staged("stage_bank_monthly")
        rates = mart.staged("stage_rates")
        cpi = mart.staged("stage_cpi_monthly")
    else:
        raw_bank = spark.read.schema(RAW_BANK_MONTHLY).parquet(
            f"{data_dir}/raw_bank_monthly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        raw_rates = spark.read.schema(RAW_RATES).parquet(
            f"{data_dir}/raw_rates.parquet"
        )
        raw_cpi = spark.read.schema(RAW_CPI_MONTHLY).parquet(
            f"{data_dir}/raw_cpi_monthly.parquet"
        )
        banks = mapping.groupBy(*mapping.columns).agg(F.count("*").alias("copies"))
        bank = type_bank_monthly(raw_bank, banks).accepted
        rates = type_rates(raw_rates).accepted
        cpi = type_cpi_monthly(raw_cpi).accepted

    cpi_null_checks = {
        "cpi_index_unavailable_rows": "cpi_index",
        "cpi_yoy_unavailable_rows": "cpi_yoy_pct",
        "cpi_mom_unavailable_rows": "cpi_mom_pct",
    }
    join_profile = _profile_join_cardinality(
        bank, rates, cpi, list(RATE_SERIES), cpi_null_checks
    )
    start_dates = {
        "index": release.cpi_months.first,
        "yoy": release.cpi_yoy_start,
        "mom": release.cpi_mom_start,
    }
    row_count = F.col("bank_rows_before")
    counts = join_profile.agg(
        F.sum(row_count).alias("staged"),
        *[
            F.sum(F.when(F.col("report_date") < start, row_count)).alias(
                f"before_{name}"
            )
            for name, start in start_dates.items()
        ],
        *[
            F.sum(check).alias(check)
            for check in join_profile.drop("report_date").columns
        ],
    )
    expected = {
        "bank_rows_before": F.col("staged"),
        "bank_rows_after": F.col("staged"),
        "unmatched_cpi_rows": F.col("before_index"),
        "cpi_index_unavailable_rows": F.col("before_index"),
        "cpi_yoy_unavailable_rows": F.col("before_yoy"),
        "cpi_mom_unavailable_rows": F.col("before_mom"),
    }
    baseline_columns = ["staged", "before_index", "before_yoy", "before_mom"]
    return build_check_report(
        counts.fillna(0), keep=baseline_columns, expected=expected
    ).drop(*baseline_columns)


def trial_join_quarterly(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Dry-run the quarterly bank-to-macro joins on staging, and count the quarters with incomplete mean rates.

    Returns one row per check. A valid join preserves the bank row count and matches every row to rates and CPI values.
    """
    if warehouse:
        mart = Mart(spark, warehouse)
        bank = mart.staged("stage_bank_quarterly")
        rates = mart.staged("stage_rates")
        cpi = mart.staged("stage_cpi_quarterly")
    else:
        raw_bank = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
            f"{data_dir}/raw_bank_quarterly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        raw_rates = spark.read.schema(RAW_RATES).parquet(
            f"{data_dir}/raw_rates.parquet"
        )
        raw_cpi = spark.read.schema(RAW_CPI_QUARTERLY).parquet(
            f"{data_dir}/raw_cpi_quarterly.parquet"
        )
        banks = mapping.groupBy(*mapping.columns).agg(F.count("*").alias("copies"))
        bank = type_bank_quarterly(raw_bank, banks).accepted
        rates = type_rates(raw_rates).accepted
        cpi = type_cpi_quarterly(raw_cpi).accepted

    cpi_null_checks = {
        "cpi_index_unavailable_rows": "cpi_index",
        "cpi_qoq_unavailable_rows": "cpi_qoq_pct",
    }
    join_profile = _profile_join_cardinality(
        bank, quarterly_rate_means(rates), cpi, list(RATE_MEANS), cpi_null_checks
    )
    has_missing_mean = F.isnotnull("report_date") & (
        F.col("missing_rate_value_rows") > 0
    )
    counts = join_profile.agg(
        F.sum("bank_rows_before").alias("staged"),
        F.count("report_date").alias("required_quarters"),
        F.count_if(has_missing_mean).alias("incomplete_rate_quarters"),
        *[
            F.sum(check).alias(check)
            for check in join_profile.drop("report_date").columns
        ],
    )
    report = build_check_report(
        counts.fillna(0),
        keep=["staged"],
        expected={"bank_rows_after": F.col("staged")},
        informational=["required_quarters", "bank_rows_before"],
    )
    return report.drop("staged", "expected_count")


def date_key_coverage(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Verify that the date dimension contains every date the model requires, with the correct period-end flag.

    Returns one row per scope: the two bank facts, the two macro facts, and the input months of quarterly mean rates.
    """
    if warehouse:
        mart = Mart(spark, warehouse)
        monthly = mart.staged("stage_bank_monthly")
        quarterly = mart.staged("stage_bank_quarterly")
        calendar = read_table(spark, f"{warehouse}/core/dim_date")
    else:
        raw_monthly = spark.read.schema(RAW_BANK_MONTHLY).parquet(
            f"{data_dir}/raw_bank_monthly.parquet"
        )
        raw_quarterly = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
            f"{data_dir}/raw_bank_quarterly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        banks = mapping.groupBy(*mapping.columns).agg(F.count("*").alias("copies"))
        monthly = type_bank_monthly(raw_monthly, banks).accepted
        quarterly = type_bank_quarterly(raw_quarterly, banks).accepted
        calendar = build_calendar(spark, release)

    # Calendar lookups for each staged bank date, as (scope, required date, number of rows requiring that date).
    report_date = F.col("report_date")
    one = F.lit(1).cast("bigint")
    rate_months = [
        F.last_day(F.add_months(F.trunc(report_date, "quarter"), offset))
        for offset in range(3)
    ]
    monthly_lookups = [
        ("bank_monthly", report_date, F.col("bank_rows")),
        ("macro_monthly", report_date, one),
    ]
    quarterly_lookups = [
        ("bank_quarterly", report_date, F.col("bank_rows")),
        ("macro_quarterly", report_date, one),
        *[("quarterly_rate_inputs", month_end, one) for month_end in rate_months],
    ]
    panels = [
        (monthly, monthly_lookups),
        (quarterly, quarterly_lookups),
    ]

    # Seed with one row per scope so that empty scopes still appear in the result.
    scope_names = sorted({scope for scope, _, _ in monthly_lookups + quarterly_lookups})
    required_dates = spark.tvf.explode(F.lit(scope_names)).toDF("scope_name")
    for staged, lookups in panels:
        lookup_structs = [
            F.struct(
                F.lit(scope).alias("scope_name"),
                calendar_date.alias("calendar_date"),
                row_count.alias("rows"),
            )
            for scope, calendar_date, row_count in lookups
        ]
        bank_counts = staged.groupBy(report_date).agg(
            F.sum("copies").alias("bank_rows")
        )
        panel_dates = bank_counts.select(F.inline(F.array(*lookup_structs)))
        required_dates = required_dates.unionByName(
            panel_dates, allowMissingColumns=True
        )

    is_quarterly = F.col("scope_name").isin("bank_quarterly", "macro_quarterly")
    is_period_end = F.when(is_quarterly, F.col("is_quarter_end")).otherwise(
        F.col("is_month_end")
    )
    row_count = F.col("rows")
    coverage = (
        required_dates.join(F.broadcast(calendar), "calendar_date", "left")
        .groupBy("scope_name")
        .agg(
            F.sum(row_count).alias("required_rows"),
            F.sum(F.when(is_period_end.isNotNull(), row_count)).alias("matched_rows"),
            F.sum(F.when(is_period_end.isNull(), row_count)).alias("unmatched_rows"),
            F.sum(F.when(~is_period_end, row_count)).alias("wrong_period_flags"),
        )
        .fillna(0)
    )
    is_covered = (F.col("required_rows") > 0) & (
        F.greatest("unmatched_rows", "wrong_period_flags") == 0
    )
    return coverage.withColumn("status", F.when(is_covered, "PASS").otherwise("FAIL"))
