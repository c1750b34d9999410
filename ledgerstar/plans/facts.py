"""Build the star schema: the shared date dimension, two bank fact tables and two macro fact tables.

Each job publishes one table under ``<warehouse>/core`` or ``<warehouse>/mart`` after validating its key, not-null and
period-end constraints, and quarantines rejected rows. With ``strict``, any rejected row fails the load. Missing
values are never imputed, forward-filled or interpolated. Fact tables are built from upstream tables in the same
warehouse, falling back to the raw tables if those have not been published.
"""

from calendar import month_name
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import and_, or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.conversions import RATIO_TYPE, period_end
from ledgerstar.layout import (
    BANK_KEY,
    BANK_MAPPING,
    CPI_MONTHLY_SERIES,
    CPI_QUARTERLY_SERIES,
    LOAD_ORDER,
    LOAD_STAMPS,
    MONTH,
    MONTHLY_FACT_COLUMNS,
    QUARTER,
    QUARTERLY_FACT_COLUMNS,
    QUARTERLY_REQUIRED,
    RATE_MEANS,
    RATE_SERIES,
    RAW_BANK_MONTHLY,
    RAW_BANK_QUARTERLY,
    RAW_CPI_MONTHLY,
    RAW_CPI_QUARTERLY,
    RAW_RATES,
    RELEASE,
    Release,
)
from ledgerstar.operators.checks import build_check_report, require_pass
from ledgerstar.operators.mart import Mart
from ledgerstar.operators.publishing import (
    Load,
    is_published,
    publish_table,
    read_quarantine,
    read_table,
    create_scratch_folder,
    temporary_folder,
)
from ledgerstar.operators.sieves import KeySieve
from ledgerstar.plans.staging import (
    TypedRows,
    type_bank_monthly,
    type_bank_quarterly,
    type_cpi_monthly,
    type_cpi_quarterly,
    type_rates,
)


class BankFact(NamedTuple):
    """Specification of a bank fact table: its raw row parser, columns, required columns and grain."""

    name: str
    type_rows: Callable[[DataFrame, DataFrame], TypedRows]
    columns: Sequence[str]
    required: Sequence[str]
    grain: int

    @property
    def staging(self) -> str:
        return self.name.replace("fact_", "stage_")

    def read_raw(self, spark: SparkSession, data_dir: str) -> DataFrame:
        schema = RAW_BANK_MONTHLY if self.grain == MONTH else RAW_BANK_QUARTERLY
        return spark.read.schema(schema).parquet(
            f"{data_dir}/{self.name.replace('fact_', 'raw_')}.parquet"
        )


MONTHLY_FACT = BankFact(
    "fact_bank_monthly",
    type_bank_monthly,
    MONTHLY_FACT_COLUMNS,
    MONTHLY_FACT_COLUMNS,
    MONTH,
)
QUARTERLY_FACT = BankFact(
    "fact_bank_quarterly",
    type_bank_quarterly,
    QUARTERLY_FACT_COLUMNS,
    QUARTERLY_REQUIRED,
    QUARTER,
)
BANK_FACTS = [MONTHLY_FACT, QUARTERLY_FACT]


# Calendar


def build_calendar(spark: SparkSession, release: Release = RELEASE) -> DataFrame:
    """Build one row per day in the release's calendar range, with labels, sort keys and period ends."""
    day_count = (release.calendar_end - release.calendar_start).days + 1
    days = spark.range(day_count, numPartitions=1).select(
        F.date_add(F.lit(release.calendar_start), F.col("id").cast("int")).alias(
            "calendar_date"
        )
    )
    day = F.col("calendar_date")
    year = F.year(day)
    quarter = F.quarter(day)
    month = F.month(day)
    month_end = F.last_day(day)
    quarter_end = period_end(day, QUARTER)
    return days.select(
        day,
        year.cast("smallint").alias("calendar_year"),
        quarter.cast("tinyint").alias("quarter_number"),
        month.cast("tinyint").alias("month_number"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.format_string("%d Q%d", year, quarter).alias("year_quarter"),
        (year * 10 + quarter).alias("year_quarter_sort"),
        F.date_format(day, "yyyy-MM").alias("year_month"),
        (year * 100 + month).alias("year_month_sort"),
        month_end.alias("month_end_date"),
        quarter_end.alias("quarter_end_date"),
        (day == month_end).alias("is_month_end"),
        (day == quarter_end).alias("is_quarter_end"),
    )


def validate_calendar(calendar: DataFrame, release: Release = RELEASE) -> DataFrame:
    """Validate a stored calendar's row count, keys, continuity, boundaries, labels, sort keys and flags.

    Every attribute is recomputed from the ISO date string, independently of the logic that built it.
    """
    day = F.col("calendar_date")
    iso_date = day.cast("string")
    year = iso_date.substr(1, 4).cast("int")
    month = iso_date.substr(6, 2).cast("int")
    quarter = F.ceil(month / 3).cast("int")
    month_end = F.date_sub(F.add_months(F.make_date(year, month, F.lit(1)), 1), 1)
    quarter_end = F.date_sub(
        F.add_months(F.make_date(year, quarter * 3, F.lit(1)), 1), 1
    )
    expected_attributes = {
        "date_attribute_mismatches": {
            "calendar_year": year,
            "quarter_number": quarter,
            "month_number": month,
        },
        "label_mismatches": {
            "month_name": F.get(F.lit(list(month_name)), month),
            "year_quarter": F.concat_ws(
                " Q", iso_date.substr(1, 4), quarter.cast("string")
            ),
            "year_month": iso_date.substr(1, 7),
        },
        "sort_key_mismatches": {
            "year_quarter_sort": year * 10 + quarter,
            "year_month_sort": year * 100 + month,
        },
        "period_end_date_mismatches": {
            "month_end_date": month_end,
            "quarter_end_date": quarter_end,
        },
        "period_end_flag_mismatches": {
            "is_month_end": day == month_end,
            "is_quarter_end": day == quarter_end,
        },
    }
    mismatches = {
        check: reduce(
            or_, [~value.eqNullSafe(F.col(column)) for column, value in columns.items()]
        )
        for check, columns in expected_attributes.items()
    }

    row_num = F.col("copy_no")
    day_count = (release.calendar_end - release.calendar_start).days + 1
    spanned_days = F.datediff(F.max(day), F.min(day)) + 1
    valid_start = F.min(day).eqNullSafe(release.calendar_start)
    valid_end = F.max(day).eqNullSafe(release.calendar_end)
    counts = calendar.withColumn(
        "copy_no", F.row_number().over(Window.partitionBy(day).orderBy(day))
    ).agg(
        F.abs(F.count("*") - day_count).alias("row_count_difference"),
        F.count_if(row_num == 2).alias("duplicate_date_keys"),
        (spanned_days - F.count(F.when(row_num == 1, day))).alias(
            "missing_dates_in_span"
        ),
        (2 - valid_start.cast("int") - valid_end.cast("int")).alias(
            "boundary_mismatches"
        ),
        *[F.count_if(mismatch).alias(check) for check, mismatch in mismatches.items()],
        F.count_if(reduce(or_, map(F.isnull, calendar.columns))).alias(
            "null_attribute_rows"
        ),
        F.count_if("is_month_end").alias("month_end_rows"),
        F.count_if("is_quarter_end").alias("quarter_end_rows"),
        F.count_if(iso_date.endswith("-02-29")).alias("leap_day_rows"),
    )

    days = [
        release.calendar_start + timedelta(days=offset) for offset in range(day_count)
    ]
    month_ends = [end for end in days if (end + timedelta(days=1)).day == 1]
    expected = {
        "month_end_rows": F.lit(len(month_ends)),
        "quarter_end_rows": F.lit(sum(end.month % 3 == 0 for end in month_ends)),
        "leap_day_rows": F.lit(sum(end.day == 29 for end in month_ends)),
    }
    return build_check_report(counts, expected=expected)


def dim_date(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Build and publish the date dimension shared by all fact tables.

    Also publishes two reports: the calendar audit, which must pass, and the staged bank dates missing from the
    calendar, whose fact rows would not match any period filter. An existing calendar in the warehouse is reused
    and revalidated.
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
    warehouse = warehouse or create_scratch_folder(spark)

    if not is_published(spark, f"{warehouse}/core/dim_date"):
        days = build_calendar(spark, release)
        publish_table(
            days,
            f"{warehouse}/core/dim_date",
            key=["calendar_date"],
            required=days.columns,
        )
    calendar = read_table(spark, f"{warehouse}/core/dim_date")
    audit = validate_calendar(calendar, release)
    if not is_published(spark, f"{warehouse}/reports/calendar_audit"):
        audit = publish_table(audit, f"{warehouse}/reports/calendar_audit")
    require_pass(audit)

    banks = mapping.groupBy(*mapping.columns).agg(F.count("*").alias("copies"))
    monthly = type_bank_monthly(raw_monthly, banks).accepted.withColumn(
        "source", F.lit("monthly")
    )
    quarterly = type_bank_quarterly(raw_quarterly, banks).accepted.withColumn(
        "source", F.lit("quarterly")
    )
    staged = monthly.unionByName(quarterly, allowMissingColumns=True)
    staged_dates = staged.groupBy("source", "report_date").agg(
        F.sum("copies").alias("staged_rows")
    )
    unmatched_dates = staged_dates.join(
        calendar, F.col("report_date") == F.col("calendar_date"), "left_anti"
    )
    if not is_published(spark, f"{warehouse}/reports/uncovered_dates"):
        publish_table(unmatched_dates, f"{warehouse}/reports/uncovered_dates")
    return calendar


# Bank facts


def validate_fact_rows(staged: DataFrame, required: Sequence[str], grain: int) -> Load:
    """Accept staged rows with non-null ``required`` columns and a period-end date; reject the rest with a reason."""
    is_complete = reduce(and_, map(F.isnotnull, required))
    is_valid = is_complete & (F.col("report_date") == period_end("report_date", grain))
    reason = F.when(is_complete, "NOT_PERIOD_END").otherwise("MISSING_VALUE")
    return Load(
        staged.filter(is_valid), staged.filter(~is_valid).withColumn("reason", reason)
    )


def get_latest_records(
    valid_rows: DataFrame, columns: Sequence[str], order_by: Sequence[str] = LOAD_ORDER
) -> DataFrame:
    """Return ``columns`` from the latest record per bank and date, so restatements supersede earlier records.

    Uses an aggregate rather than a window: partial aggregation keeps one row per key in each task before the
    shuffle, however many times an institution has resubmitted it.
    """
    values = F.struct(*[column for column in columns if column not in BANK_KEY])
    latest = valid_rows.groupBy(*BANK_KEY).agg(
        F.max_by(values, F.struct(*order_by)).alias("current")
    )
    return latest.select(*BANK_KEY, "current.*")


def build_duplicate_key_filter(
    staged: DataFrame, folder: str | None = None
) -> KeySieve:
    """Build a filter for (bank, date) keys with multiple staged rows or ``copies``, shuffling only the keys."""
    key_counts = staged.groupBy(*BANK_KEY).agg(F.sum("copies").alias("staged_rows"))
    return KeySieve(
        key_counts.filter(F.col("staged_rows") > 1).select(*BANK_KEY), folder
    )


def build_monthly_fact_rows(
    raw: DataFrame, mapping: DataFrame, columns: Sequence[str] = MONTHLY_FACT_COLUMNS
) -> DataFrame:
    """Build the monthly bank fact directly from the raw panel. Pass fewer ``columns`` to reduce the shuffle size."""
    staged = type_bank_monthly(raw, mapping.distinct()).accepted
    return get_latest_records(
        validate_fact_rows(staged, MONTHLY_FACT_COLUMNS, MONTH).accepted, columns
    )


def build_quarterly_fact_rows(
    raw: DataFrame, mapping: DataFrame, columns: Sequence[str] = QUARTERLY_FACT_COLUMNS
) -> DataFrame:
    """Build the quarterly bank fact directly from the raw panel. Only the liquidity ratios are nullable."""
    staged = type_bank_quarterly(raw, mapping.distinct()).accepted
    return get_latest_records(
        validate_fact_rows(staged, QUARTERLY_REQUIRED, QUARTER).accepted, columns
    )


def build_fact_snapshots(
    fact: BankFact, staged: DataFrame, cutoff: datetime, amounts: Sequence[str]
) -> DataFrame:
    """Compute a bank fact's current snapshot and its snapshot just before ``cutoff`` in a single pass.

    ``current`` and ``pinned`` are structs of the amounts. ``pinned`` is null for keys not loaded before ``cutoff``.
    """
    valid_rows = validate_fact_rows(staged, fact.required, fact.grain).accepted
    values = F.struct(*amounts)
    sort_key = F.struct(*LOAD_ORDER)
    return valid_rows.groupBy(*BANK_KEY).agg(
        F.max_by(values, sort_key).alias("current"),
        F.max_by(values, F.when(F.col("loaded_at") < cutoff, sort_key)).alias("pinned"),
    )


def load_bank_fact(
    fact: BankFact,
    staged: DataFrame,
    path: str,
    order_by: Sequence[str] = LOAD_ORDER,
    unreadable: DataFrame | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the latest record per bank and date from materialized staged rows, partitioned by date.

    ``copies`` is the number of occurrences that a staged row represents. Each occurrence is written to either the fact
    table or its quarantine, and ``unreadable`` rows are quarantined too. The stored rows retain their load metadata,
    which is used to merge later deliveries.
    """
    retained_cols = list(dict.fromkeys([*fact.columns, *LOAD_STAMPS, *order_by]))
    valid_rows, invalid_rows = validate_fact_rows(
        staged.select(*retained_cols, "copies"), fact.required, fact.grain
    )
    values = F.struct(*[column for column in retained_cols if column not in BANK_KEY])
    sort_key = F.struct(*order_by)

    def get_rejected_rows(written: DataFrame) -> DataFrame:
        # Only duplicate keys have superseded rows. The fact table keeps one copy of the latest record; any other
        # copies are marked as superseded along with the older records.
        duplicate_keys = written.filter(F.col("staged_rows") > 1).select(
            *BANK_KEY, sort_key.alias("current_load")
        )
        superseded = (
            duplicate_rows.join(duplicate_keys, BANK_KEY)
            .groupBy(*retained_cols)
            .agg(
                (
                    F.sum("copies")
                    - F.max((sort_key == F.col("current_load")).cast("int"))
                ).alias("copies")
            )
            .filter(F.col("copies") > 0)
            .withColumn("reason", F.lit("SUPERSEDED"))
        )
        rejected = invalid_rows.unionByName(superseded)
        return (
            rejected
            if unreadable is None
            else rejected.unionByName(unreadable, allowMissingColumns=True)
        )

    with temporary_folder(staged.sparkSession) as temp_dir:
        # Rows with a unique key skip deduplication, so they are shuffled only once, into their date partition.
        duplicate_rows, unique_rows = build_duplicate_key_filter(
            valid_rows, temp_dir
        ).split(valid_rows)
        latest_rows = (
            duplicate_rows.groupBy(*BANK_KEY)
            .agg(
                F.max_by(values, sort_key).alias("current"),
                F.sum("copies").alias("staged_rows"),
            )
            .select(*BANK_KEY, "current.*", "staged_rows")
            .unionByName(unique_rows.withColumnRenamed("copies", "staged_rows"))
        )
        return publish_table(
            latest_rows.hint("rebalance", "report_date"),
            path,
            key=BANK_KEY,
            required=fact.required,
            checks={
                "period_end": F.col("report_date")
                == period_end("report_date", fact.grain)
            },
            rejected=get_rejected_rows,
            partition_by="report_date",
            strict=strict,
        ).select(*fact.columns)


def stage_for_fact(
    fact: BankFact, raw: DataFrame, mapping: DataFrame, path: str
) -> Load:
    """Parse raw panel rows in one pass and write them to ``path``, counting duplicate mapping rows in ``copies``.

    Malformed rows keep their raw values in the ``raw_text`` struct so they can share a quarantine with typed rows.
    """
    banks = mapping.groupBy(*mapping.columns).agg(F.count("*").alias("copies"))
    staged = publish_table(fact.type_rows(raw, banks).judged, path, judged=True)
    malformed = read_quarantine(raw.sparkSession, path)
    metadata = ["bank_code", *LOAD_STAMPS, "copies", "reason"]
    return Load(
        staged,
        malformed.select(
            *metadata, F.struct(*malformed.drop(*metadata).columns).alias("raw_text")
        ),
    )


def fact_bank_monthly(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the monthly bank fact from the latest record with all seven balances per bank and month end."""
    warehouse = warehouse or create_scratch_folder(spark)
    path = f"{warehouse}/mart/fact_bank_monthly"
    if is_published(spark, f"{warehouse}/staging/stage_bank_monthly"):
        return load_bank_fact(
            MONTHLY_FACT,
            Mart(spark, warehouse).staged("stage_bank_monthly"),
            path,
            strict=strict,
        )

    raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
        f"{data_dir}/raw_bank_monthly.parquet"
    )
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )
    with temporary_folder(spark) as temp_dir:
        staged, malformed = stage_for_fact(
            MONTHLY_FACT, raw, mapping, f"{temp_dir}/staged"
        )
        return load_bank_fact(
            MONTHLY_FACT, staged, path, unreadable=malformed, strict=strict
        )


def fact_bank_quarterly(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the quarterly bank fact from the latest record with complete capital figures per bank and quarter end."""
    warehouse = warehouse or create_scratch_folder(spark)
    path = f"{warehouse}/mart/fact_bank_quarterly"
    if is_published(spark, f"{warehouse}/staging/stage_bank_quarterly"):
        staged = Mart(spark, warehouse).staged("stage_bank_quarterly")
        return load_bank_fact(QUARTERLY_FACT, staged, path, strict=strict)

    raw = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
        f"{data_dir}/raw_bank_quarterly.parquet"
    )
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )
    with temporary_folder(spark) as temp_dir:
        staged, malformed = stage_for_fact(
            QUARTERLY_FACT, raw, mapping, f"{temp_dir}/staged"
        )
        return load_bank_fact(
            QUARTERLY_FACT, staged, path, unreadable=malformed, strict=strict
        )


# Macro facts


def align_macro_monthly(
    dated_rows: DataFrame, rates: DataFrame, cpi: DataFrame
) -> Load:
    """Join staged rates and CPI to each distinct ``report_date`` in ``dated_rows``, normally the bank fact.

    Each month requires exactly one complete rate row. Monthly CPI has a shorter history, so it may be missing.
    Months with duplicate CPI rows are rejected because the job cannot determine which row is correct.
    """
    rates_by_date = rates.groupBy("report_date").agg(
        F.count("*").alias("rate_rows"),
        *[F.max(rate).alias(rate) for rate in RATE_SERIES],
    )
    cpi_by_date = cpi.groupBy("report_date").agg(
        F.count("*").alias("price_rows"),
        *[F.max(series).alias(series) for series in CPI_MONTHLY_SERIES],
    )
    reason = (
        F.when(F.isnull("rate_rows"), "NO_RATE_ROW")
        .when(F.col("rate_rows") > 1, "REPEATED_RATE_ROW")
        .when(reduce(or_, map(F.isnull, RATE_SERIES)), "MISSING_RATE")
        .when(F.col("price_rows") > 1, "REPEATED_PRICE_ROW")
    )
    months = (
        dated_rows.select("report_date")
        .distinct()
        .join(rates_by_date, "report_date", "left")
        .join(cpi_by_date, "report_date", "left")
        .select(
            "report_date", *RATE_SERIES, *CPI_MONTHLY_SERIES, reason.alias("reason")
        )
    )
    return Load(
        months.filter(F.isnull("reason")).drop("reason"),
        months.filter(F.isnotnull("reason")),
    )


def quarterly_rate_means(rates: DataFrame) -> DataFrame:
    """Compute the mean of each staged rate per calendar quarter, keyed by the quarter-end date.

    A mean is null unless the quarter has exactly one row on each of its three month ends, has no other rows,
    and the rate is non-null in all three.
    """
    day = F.col("report_date")
    # Each month end sets its own bit, so three set bits mean three distinct months.
    month_end_mask = F.bit_or(
        F.when(day == F.last_day(day), F.pow(F.lit(2), F.month(day)).cast("int"))
    )
    is_complete_quarter = (F.count("*") == 3) & (F.bit_count(month_end_mask) == 3)
    means = [
        F.when(is_complete_quarter & (F.count(rate) == 3), F.avg(rate))
        .cast(RATIO_TYPE)
        .alias(mean)
        for mean, rate in RATE_MEANS.items()
    ]
    quarters = (
        rates.filter(day.isNotNull())
        .groupBy(period_end(day, QUARTER).alias("quarter_end"))
        .agg(*means)
    )
    return quarters.withColumnRenamed("quarter_end", "report_date")


def align_macro_quarterly(
    dated_rows: DataFrame, rates: DataFrame, cpi: DataFrame
) -> Load:
    """Join quarterly rate means and staged CPI to each distinct ``report_date`` in ``dated_rows``.

    Each quarter requires exactly one complete CPI row. Rate means that cannot be computed remain null.
    """
    cpi_by_date = cpi.groupBy("report_date").agg(
        F.count("*").alias("price_rows"),
        *[F.max(series).alias(series) for series in CPI_QUARTERLY_SERIES],
    )
    reason = (
        F.when(F.isnull("price_rows"), "NO_PRICE_ROW")
        .when(F.col("price_rows") > 1, "REPEATED_PRICE_ROW")
        .when(reduce(or_, map(F.isnull, CPI_QUARTERLY_SERIES)), "MISSING_PRICE")
    )
    quarters = (
        dated_rows.select("report_date")
        .distinct()
        .join(quarterly_rate_means(rates), "report_date", "left")
        .join(cpi_by_date, "report_date", "left")
        .select(
            "report_date", *RATE_MEANS, *CPI_QUARTERLY_SERIES, reason.alias("reason")
        )
    )
    return Load(
        quarters.filter(F.isnull("reason")).drop("reason"),
        quarters.filter(F.isnotnull("reason")),
    )


def fact_macro_monthly(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the monthly macro fact: interest rates and CPI for each month in the monthly bank fact."""
    warehouse = warehouse or create_scratch_folder(spark)
    inputs = [
        "mart/fact_bank_monthly",
        "staging/stage_rates",
        "staging/stage_cpi_monthly",
    ]
    if all(is_published(spark, f"{warehouse}/{table}") for table in inputs):
        mart = Mart(spark, warehouse)
        bank_fact = mart.fact("fact_bank_monthly")
        rates = mart.staged("stage_rates")
        cpi = mart.staged("stage_cpi_monthly")
    else:
        raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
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
        bank_fact = build_monthly_fact_rows(raw, mapping)
        rates = type_rates(raw_rates).accepted
        cpi = type_cpi_monthly(raw_cpi).accepted

    # Materialize the dates: both the fact and its quarantine need them, and computing them scans all bank rows.
    months_path = f"{create_scratch_folder(spark)}/months"
    bank_fact.select("report_date").distinct().write.parquet(months_path)
    months = spark.read.schema("report_date date").parquet(months_path)

    aligned, rejected = align_macro_monthly(months, rates, cpi)
    return publish_table(
        aligned,
        f"{warehouse}/mart/fact_macro_monthly",
        key=["report_date"],
        required=list(RATE_SERIES),
        checks={"period_end": F.col("report_date") == F.last_day("report_date")},
        rejected=rejected,
        strict=strict,
    )


def fact_macro_quarterly(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the quarterly macro fact: mean rates and published CPI for each quarter in the quarterly bank fact."""
    warehouse = warehouse or create_scratch_folder(spark)
    inputs = [
        "mart/fact_bank_quarterly",
        "staging/stage_rates",
        "staging/stage_cpi_quarterly",
    ]
    if all(is_published(spark, f"{warehouse}/{table}") for table in inputs):
        mart = Mart(spark, warehouse)
        bank_fact = mart.fact("fact_bank_quarterly")
        rates = mart.staged("stage_rates")
        cpi = mart.staged("stage_cpi_quarterly")
    else:
        raw = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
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
        bank_fact = build_quarterly_fact_rows(raw, mapping)
        rates = type_rates(raw_rates).accepted
        cpi = type_cpi_quarterly(raw_cpi).accepted

    # Materialize the dates: both the fact and its quarantine need them, and computing them scans all bank rows.
    quarters_path = f"{create_scratch_folder(spark)}/quarters"
    bank_fact.select("report_date").distinct().write.parquet(quarters_path)
    quarters = spark.read.schema("report_date date").parquet(quarters_path)

    aligned, rejected = align_macro_quarterly(quarters, rates, cpi)
    return publish_table(
        aligned,
        f"{warehouse}/mart/fact_macro_quarterly",
        key=["report_date"],
        required=list(CPI_QUARTERLY_SERIES),
        checks={
            "period_end": F.col("report_date") == period_end("report_date", QUARTER)
        },
        rejected=rejected,
        strict=strict,
    )


class MacroFact(NamedTuple):
    """Specification of a macro fact table: its driving bank fact, CPI staging table, and align and build functions."""

    name: str
    bank_fact: BankFact
    prices: str
    align: Callable[[DataFrame, DataFrame, DataFrame], Load]
    build: Callable[[SparkSession, str, str], DataFrame]


MACRO_FACTS = [
    MacroFact(
        "fact_macro_monthly",
        MONTHLY_FACT,
        "stage_cpi_monthly",
        align_macro_monthly,
        fact_macro_monthly,
    ),
    MacroFact(
        "fact_macro_quarterly",
        QUARTERLY_FACT,
        "stage_cpi_quarterly",
        align_macro_quarterly,
        fact_macro_quarterly,
    ),
]


# Full star schema


def derive_star_schema(
    spark: SparkSession,
    data_dir: str,
    release: Release = RELEASE,
    keys_only: bool = False,
) -> dict[str, DataFrame]:
    """Derive the two dimensions and four facts from the raw tables, keyed by name, for jobs without a warehouse.

    The macro facts depend on the bank facts, so the bank facts are materialized in a scratch directory to parse each
    panel only once. With ``keys_only``, they contain just the bank and date keys, which is enough for referential
    integrity checks.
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
    raw_rates = spark.read.schema(RAW_RATES).parquet(f"{data_dir}/raw_rates.parquet")
    raw_cpi_monthly = spark.read.schema(RAW_CPI_MONTHLY).parquet(
        f"{data_dir}/raw_cpi_monthly.parquet"
    )
    raw_cpi_quarterly = spark.read.schema(RAW_CPI_QUARTERLY).parquet(
        f"{data_dir}/raw_cpi_quarterly.parquet"
    )

    monthly = build_monthly_fact_rows(raw_monthly, mapping)
    quarterly = build_quarterly_fact_rows(raw_quarterly, mapping)
    if keys_only:
        monthly = monthly.select(*BANK_KEY)
        quarterly = quarterly.select(*BANK_KEY)
    scratch_dir = create_scratch_folder(spark)
    monthly.write.parquet(f"{scratch_dir}/monthly")
    quarterly.write.parquet(f"{scratch_dir}/quarterly")
    monthly = spark.read.schema(monthly.schema).parquet(f"{scratch_dir}/monthly")
    quarterly = spark.read.schema(quarterly.schema).parquet(f"{scratch_dir}/quarterly")

    rates = type_rates(raw_rates).accepted
    cpi_monthly = type_cpi_monthly(raw_cpi_monthly).accepted
    cpi_quarterly = type_cpi_quarterly(raw_cpi_quarterly).accepted
    return {
        "dim_bank": mapping,
        "dim_date": build_calendar(spark, release),
        "fact_bank_monthly": monthly,
        "fact_bank_quarterly": quarterly,
        "fact_macro_monthly": align_macro_monthly(monthly, rates, cpi_monthly).accepted,
        "fact_macro_quarterly": align_macro_quarterly(
            quarterly, rates, cpi_quarterly
        ).accepted,
    }
