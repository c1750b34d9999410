"""Star schema validation: fact table checks, reconciliation with staging, and referential integrity audits.

The bank dimension is maintained manually and may contain duplicate codes, so joining to it can multiply fact rows.
These jobs compute that fan-out from per-key counts instead of materializing it. Each job reads the tables stored in
``warehouse``, or derives them from the raw tables if no warehouse is given.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import mul, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.conversions import (
    cell_text,
    period_end,
    period_number,
    to_number,
)
from ledgerstar.layout import (
    BANK_KEY,
    BANK_MAPPING,
    CAPITAL_AMOUNTS,
    CAPITAL_RATIOS,
    FACT_COLUMNS,
    LIQUIDITY_RATIOS,
    LOAD_ORDER,
    MODEL_KEYS,
    MONTH,
    MONTHLY_AMOUNTS,
    MONTHLY_FACT_COLUMNS,
    QUARTERLY_REQUIRED,
    RATE_MEANS,
    RATE_SERIES,
    RAW_BANK_MONTHLY,
    RAW_BANK_QUARTERLY,
    RAW_CPI_DETAIL,
    RAW_CPI_QUARTERLY,
    RELEASE,
    Release,
    Span,
)
from ledgerstar.operators.checks import (
    build_check_report,
    compare_by_digest,
    compare_rows,
)
from ledgerstar.operators.mart import Mart
from ledgerstar.operators.publishing import read_table, create_scratch_folder, stored
from ledgerstar.plans.facts import (
    BANK_FACTS,
    MACRO_FACTS,
    MONTHLY_FACT,
    QUARTERLY_FACT,
    BankFact,
    build_calendar,
    get_latest_records,
    build_monthly_fact_rows,
    validate_fact_rows,
    build_quarterly_fact_rows,
    quarterly_rate_means,
    build_duplicate_key_filter,
    derive_star_schema,
)
from ledgerstar.plans.staging import (
    CURRENT_FRAMEWORK,
    EARLIER_FRAMEWORK,
    FRAMEWORK_CHANGE,
    NATIONAL_SHEETS,
    unpivot_detail,
    extract_series_columns,
    stage_cpi_detail,
    type_cpi_quarterly,
)
from ledgerstar.plans.staging_checks import liquidity_checks

# Foreign key relationships of the star schema: (dimension table, primary key, fact table, foreign key).
LINKS = [
    ("dim_bank", "bank_code", "fact_bank_monthly", "bank_code"),
    ("dim_bank", "bank_code", "fact_bank_quarterly", "bank_code"),
    ("dim_date", "calendar_date", "fact_bank_monthly", "report_date"),
    ("dim_date", "calendar_date", "fact_bank_quarterly", "report_date"),
    ("dim_date", "calendar_date", "fact_macro_monthly", "report_date"),
    ("dim_date", "calendar_date", "fact_macro_quarterly", "report_date"),
]


# Bank facts


def _stage_and_derive(
    spec: BankFact, raw: DataFrame, mapping: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the staged rows and derived fact for a raw panel, with duplicate mapping rows counted in ``copies``.

    Checks need both, so the staged rows are written to a scratch folder to parse and map the panel only once.
    """
    spark = raw.sparkSession
    banks = mapping.groupBy(*mapping.columns).agg(F.count("*").alias("copies"))
    staged_columns = dict.fromkeys(
        [*spec.columns, *mapping.columns, *LOAD_ORDER, "copies"]
    )
    typed = spec.type_rows(raw, banks).accepted.select(*staged_columns)
    path = f"{create_scratch_folder(spark)}/staged"
    typed.write.parquet(path)
    staged = spark.read.schema(typed.schema).parquet(path)
    return staged, get_latest_records(
        validate_fact_rows(staged, spec.required, spec.grain).accepted, spec.columns
    )


def _count_bank_fact_issues(
    fact: DataFrame,
    staged: DataFrame,
    dim_bank: DataFrame,
    calendar: DataFrame,
    span: Span,
    required: Sequence[str],
    conditions: Mapping[str, Column],
) -> DataFrame:
    """Return one row counting a bank fact's grain, lookup and dimension issues and its rows matching ``conditions``."""
    report_date = F.col("report_date")
    is_period_end = report_date == period_end(report_date, span.grain)
    conditions = {
        "missing_required_values_rows": reduce(
            or_, map(F.isnull, required), cell_text("bank_code").isNull()
        ),
        "non_period_end_rows": ~is_period_end,
        "unmatched_date_rows": F.isnull("calendar_date"),
        **conditions,
    }
    totals = [F.sum(check).alias(check) for check in conditions]

    calendar_dates = F.broadcast(calendar.select("calendar_date").distinct())
    key_counts = (
        fact.join(calendar_dates, report_date == F.col("calendar_date"), "left")
        .groupBy(*BANK_KEY)
        .agg(
            F.count("*").alias("rows"),
            *[F.count_if(cond).alias(check) for check, cond in conditions.items()],
        )
    )
    valid_date_count = F.count_if(
        is_period_end & report_date.between(span.first, span.last)
    )
    fact_banks = key_counts.groupBy("bank_code").agg(
        F.sum("rows").alias("fact_rows"),
        F.count_if(F.col("rows") > 1).alias("duplicate_keys"),
        ((F.count("*") != span.periods) | (valid_date_count != span.periods)).alias(
            "wrong_calendar"
        ),
        *totals,
    )

    # Staged and dimension rows with the same bank code are grouped together only if all their attributes match.
    attribute_comparison = compare_rows(staged, dim_bank, weight=F.col("copies"))
    source_rows = F.col("source_rows")
    target_rows = F.col("target_rows")
    has_blank = reduce(or_, [cell_text(column).isNull() for column in dim_bank.columns])
    dim_counts = attribute_comparison.groupBy(
        F.col("bank_code").alias("listed_code")
    ).agg(
        F.sum(target_rows).alias("dimension_rows"),
        F.sum(F.when(has_blank, target_rows)).alias("blank_rows"),
        (
            F.sum(source_rows) * F.sum(target_rows) - F.sum(source_rows * target_rows)
        ).alias("differing_pairs"),
    )

    fact_rows = F.col("fact_rows")
    dimension_rows = F.col("dimension_rows")
    in_dimension = F.isnotnull("listed_code") & (dimension_rows > 0)
    banks = fact_banks.join(
        dim_counts, F.col("bank_code") == F.col("listed_code"), "full"
    ).fillna({"fact_rows": 0})
    return banks.agg(
        F.abs(F.sum(fact_rows) - span.periods * F.count_if(in_dimension)).alias(
            "row_count_difference"
        ),
        F.count_if(in_dimension & (fact_rows == 0)).alias("bank_count_difference"),
        F.sum("duplicate_keys").alias("duplicate_keys"),
        F.count_if("wrong_calendar").alias("bank_calendar_mismatches"),
        F.sum(F.when(~in_dimension, fact_rows)).alias("unmatched_bank_rows"),
        F.count_if(dimension_rows > 1).alias("duplicate_bank_dimension_keys"),
        F.sum("blank_rows").alias("invalid_bank_dimension_rows"),
        F.sum(F.when(in_dimension, fact_rows * (dimension_rows - 1))).alias(
            "lookup_join_row_difference"
        ),
        F.sum(F.when(in_dimension, F.col("differing_pairs"))).alias(
            "bank_attribute_mismatch_rows"
        ),
        *totals,
    ).fillna(0)


def check_fact_bank_monthly(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Run the grain, lookup, dimension and sign checks on the monthly bank fact.

    Returns one row per check. Every bank in the dimension should have positive balances in every month of the
    release, since totals are only comparable over time if they cover the same set of banks.
    """
    if warehouse:
        mart = Mart(spark, warehouse)
        fact = mart.fact("fact_bank_monthly")
        staged = mart.staged("stage_bank_monthly")
        mapping = read_table(spark, f"{warehouse}/core/dim_bank")
        calendar = read_table(spark, f"{warehouse}/core/dim_date")
    else:
        raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
            f"{data_dir}/raw_bank_monthly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        staged, fact = _stage_and_derive(MONTHLY_FACT, raw, mapping)
        calendar = build_calendar(spark, release)

    rules = {"nonpositive_amount_rows": F.least(*MONTHLY_AMOUNTS) <= 0}
    counts = _count_bank_fact_issues(
        fact,
        staged,
        mapping,
        calendar,
        release.bank_months,
        MONTHLY_FACT_COLUMNS,
        rules,
    )
    return build_check_report(counts).drop("expected_count")


def check_fact_bank_quarterly(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Run the grain, lookup, entity-date, liquidity and framework checks on the quarterly bank fact.

    Runs the same checks as the monthly fact plus seven more. Some liquidity ratios are legitimately null, so each
    row also includes the expected count.
    """
    if warehouse:
        mart = Mart(spark, warehouse)
        fact = mart.fact("fact_bank_quarterly")
        staged = mart.staged("stage_bank_quarterly")
        mapping = read_table(spark, f"{warehouse}/core/dim_bank")
        calendar = read_table(spark, f"{warehouse}/core/dim_date")
    else:
        raw = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
            f"{data_dir}/raw_bank_quarterly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        staged, fact = _stage_and_derive(QUARTERLY_FACT, raw, mapping)
        calendar = build_calendar(spark, release)

    report_date = F.col("report_date")
    expected_framework = F.when(
        report_date < FRAMEWORK_CHANGE, EARLIER_FRAMEWORK
    ).otherwise(CURRENT_FRAMEWORK)
    liquidity_rules, expected = liquidity_checks(release)
    rules = {
        "nonpositive_amount_rows": F.least(*CAPITAL_AMOUNTS, *CAPITAL_RATIOS) <= 0,
        "nonpositive_liquidity_rows": F.least(*LIQUIDITY_RATIOS) <= 0,
        "entity_date_mismatch_rows": ~report_date.eqNullSafe(
            F.col("entity_quarter_end")
        ),
        "capital_framework_mismatch_rows": ~expected_framework.eqNullSafe(
            F.col("capital_framework")
        ),
        **liquidity_rules,
    }
    counts = _count_bank_fact_issues(
        fact,
        staged,
        mapping,
        calendar,
        release.bank_quarters,
        QUARTERLY_REQUIRED,
        rules,
    )
    return build_check_report(
        counts, keep=["all_rows", "early_rows"], expected=expected
    ).drop("all_rows", "early_rows")


def bank_fact_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Summarize each bank's date coverage in both facts and flag missing or unexpected periods."""
    if warehouse:
        mart = Mart(spark, warehouse)
        monthly = mart.fact("fact_bank_monthly")
        quarterly = mart.fact("fact_bank_quarterly")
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
        monthly = build_monthly_fact_rows(raw_monthly, mapping)
        quarterly = build_quarterly_fact_rows(raw_quarterly, mapping)

    facts = [
        ("fact_bank_monthly", monthly, release.bank_months),
        ("fact_bank_quarterly", quarterly, release.bank_quarters),
    ]
    histories = []
    for name, fact, span in facts:
        history = fact.groupBy(F.lit(name).alias("table_name"), "bank_code").agg(
            F.count("*").alias("row_count"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            (
                span.periods
                - F.count_if(F.col("report_date").between(span.first, span.last))
            ).alias("missing_periods"),
            F.count_if(~F.col("report_date").between(span.first, span.last)).alias(
                "unexpected_periods"
            ),
        )
        histories.append(history)
    status = F.when(
        (F.col("missing_periods") == 0) & (F.col("unexpected_periods") == 0), "PASS"
    ).otherwise("FAIL")
    return reduce(DataFrame.unionByName, histories).withColumn("status", status)


def missing_bank_months(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """List the month ranges in which a mapped bank has no fact rows, since totals assume that all banks report.

    A LEADING gap is a late start and a TRAILING gap an early stop, while an INTERIOR gap suggests a missing delivery.
    ALL marks a bank that has never reported.
    """
    if warehouse:
        fact = Mart(spark, warehouse).fact("fact_bank_monthly")
        mapping = read_table(spark, f"{warehouse}/core/dim_bank")
    else:
        raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
            f"{data_dir}/raw_bank_monthly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        fact = build_monthly_fact_rows(raw, mapping)

    span = release.bank_months
    start_date = F.lit(release.bank_months.first)
    reported_months = fact.filter(
        F.col("report_date").between(span.first, span.last)
    ).select(
        "bank_code",
        F.months_between("report_date", start_date).cast("int").alias("month_no"),
    )
    # Add sentinel rows just before and after the expected range so every gap lies between two rows of its bank.
    banks = mapping.select("bank_code").dropna().distinct()
    sentinels = banks.withColumn("month_no", F.explode(F.lit([-1, span.periods])))
    month_no = F.col("month_no")
    next_month_no = F.col("next_month_no")
    gaps = (
        reported_months.unionByName(sentinels)
        .withColumn(
            "next_month_no",
            F.lead(month_no).over(Window.partitionBy("bank_code").orderBy(month_no)),
        )
        .filter(next_month_no - month_no > 1)
    )
    leading = month_no == -1
    trailing = next_month_no == span.periods
    kind = (
        F.when(leading & trailing, "ALL")
        .when(leading, "LEADING")
        .when(trailing, "TRAILING")
        .otherwise("INTERIOR")
    )
    return gaps.select(
        "bank_code",
        F.last_day(F.add_months(start_date, month_no + 1)).alias("gap_start"),
        F.last_day(F.add_months(start_date, next_month_no - 1)).alias("gap_end"),
        (next_month_no - month_no - 1).alias("months"),
        kind.alias("gap_kind"),
    )


# Macro facts


def check_macro_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Check both macro facts against their bank facts, the calendar and the expected rate and CPI coverage.

    Returns one row per fact and check. The monthly CPI series start later than the bank history, so each must be
    null before its start date and non-null from then on.
    """
    if warehouse:
        mart = Mart(spark, warehouse)
        model = mart.model()
        cpi_quarterly = mart.staged("stage_cpi_quarterly")
    else:
        model = derive_star_schema(spark, data_dir, release, keys_only=True)
        raw_cpi = spark.read.schema(RAW_CPI_QUARTERLY).parquet(
            f"{data_dir}/raw_cpi_quarterly.parquet"
        )
        cpi_quarterly = type_cpi_quarterly(raw_cpi).accepted

    report_date = F.col("report_date")
    monthly_change = F.col("cpi_mom_pct")
    start_dates = {
        "cpi_index": release.cpi_months.first,
        "cpi_mom_pct": release.cpi_mom_start,
        "cpi_yoy_pct": release.cpi_yoy_start,
    }
    informational_checks = {
        "cpi_index_missing": F.isnull("cpi_index"),
        "cpi_yoy_missing": F.isnull("cpi_yoy_pct"),
        "cpi_mom_missing": monthly_change.isNull(),
        "cpi_mom_negative": monthly_change < 0,
        "cpi_mom_zero": monthly_change == 0,
    }
    in_macro = F.isnotnull("in_macro")
    in_banks = F.isnotnull("in_banks")
    null_mismatch = reduce(
        or_,
        [
            F.isnull(column) != (report_date < start)
            for column, start in start_dates.items()
        ],
    )
    monthly_counts = [
        F.count_if(in_macro & cond).alias(check)
        for check, cond in {
            "unexpected_cpi_null_pattern_rows": null_mismatch,
            **informational_checks,
        }.items()
    ]
    quarterly_counts = [
        F.count_if(in_banks & F.isnull("in_prices")).alias("unmatched_cpi_quarters")
    ]

    presence_flag = F.lit(True)
    calendar_dates = (
        model["dim_date"].select(F.col("calendar_date").alias("report_date")).distinct()
    )
    cpi_dates = cpi_quarterly.select(report_date).distinct()
    frequencies = [
        ("monthly", release.bank_months, RATE_SERIES, monthly_counts),
        ("quarterly", release.bank_quarters, RATE_MEANS, quarterly_counts),
    ]
    reports = []
    for frequency, span, rate_columns, extra_counts in frequencies:
        bank_dates = model[f"fact_bank_{frequency}"].select(report_date).distinct()
        joined = (
            model[f"fact_macro_{frequency}"]
            .withColumn("in_macro", presence_flag)
            .join(
                bank_dates.withColumn("in_banks", presence_flag), "report_date", "full"
            )
            .join(
                calendar_dates.withColumn("in_calendar", presence_flag),
                "report_date",
                "left",
            )
            .join(
                cpi_dates.withColumn("in_prices", presence_flag), "report_date", "left"
            )
        )
        first = F.min(F.when(in_macro, report_date))
        last = F.max(F.when(in_macro, report_date))
        boundary_matches = first.eqNullSafe(span.first).cast(
            "bigint"
        ) + last.eqNullSafe(span.last).cast("bigint")
        periods_in_span = (
            period_number(last, span.grain) - period_number(first, span.grain) + 1
        )
        distinct_periods = F.size(
            F.collect_set(F.when(in_macro, period_number(report_date, span.grain)))
        )
        counts = joined.agg(
            F.lit(f"fact_macro_{frequency}").alias("table_name"),
            F.abs(F.count("in_macro") - span.periods).alias("row_count_difference"),
            (2 - boundary_matches).alias("boundary_mismatches"),
            F.coalesce(periods_in_span - distinct_periods, F.lit(0)).alias(
                "missing_periods_in_span"
            ),
            F.count_if(~in_macro).alias("missing_bank_periods"),
            F.count_if(~in_banks).alias("extra_macro_periods"),
            F.count_if(in_macro & F.isnull("in_calendar")).alias("unmatched_date_rows"),
            F.count_if(in_macro & reduce(or_, map(F.isnull, rate_columns))).alias(
                "missing_rate_rows"
            ),
            F.count_if(F.least(*rate_columns) <= 0).alias("nonpositive_rate_rows"),
            F.count_if(F.col("cpi_index") <= 0).alias("nonpositive_index_rows"),
            *extra_counts,
        )
        reports.append(
            build_check_report(
                counts, keep=["table_name"], informational=list(informational_checks)
            )
        )
    return reduce(DataFrame.unionByName, reports).drop("expected_count")


# Reconciliation


def read_staging_tables(mart: Mart) -> dict[str, DataFrame]:
    """Return the five staging tables that feed the facts, keyed by name and including all loads to date."""
    names = [
        *(spec.staging for spec in BANK_FACTS),
        *(f"stage_{kind}" for kind in NATIONAL_SHEETS),
    ]
    return {name: mart.staged(name) for name in names}


def build_fact_sources(
    staged: Mapping[str, DataFrame], facts: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Return the source rows of each fact, including their ``copies`` counts.

    A macro fact's source is the unvalidated join, so it retains any duplicates and gaps that caused a rejected period.
    """
    sources = {spec.name: staged[spec.staging] for spec in BANK_FACTS}
    for macro in MACRO_FACTS:
        dates = (
            facts[macro.bank_fact.name]
            .select("report_date", F.lit(1).alias("copies"))
            .distinct()
        )
        rates = (
            staged["stage_rates"]
            if macro.bank_fact.grain == MONTH
            else quarterly_rate_means(staged["stage_rates"])
        )
        sources[macro.name] = dates.join(rates, "report_date", "left").join(
            staged[macro.prices], "report_date", "left"
        )
    return sources


def _compare_bank_rows(spec: BankFact, staged: DataFrame, fact: DataFrame) -> DataFrame:
    """Run ``compare_by_digest`` on a bank fact, grouping the rows that are expected to differ separately.

    Nearly every date has restated or incomplete rows. Isolating them lets the digests of the remaining rows match.
    """
    key_filter = build_duplicate_key_filter(staged)
    is_incomplete = reduce(or_, map(F.isnull, spec.required))
    source, target = (
        key_filter.mark(df, "is_repeated").withColumn("has_null", is_incomplete)
        for df in (staged, fact)
    )
    return compare_by_digest(
        source, target, ["report_date", "is_repeated", "has_null"], F.col("copies")
    )


def count_differences(
    sources: Mapping[str, DataFrame], facts: Mapping[str, DataFrame]
) -> DataFrame:
    """For each fact, count the source rows, the fact rows and the rows present on only one side.

    Bank facts are compared row by row only within the per-date groups whose digests differ.
    """
    comparisons = []
    bank_specs = {spec.name: spec for spec in BANK_FACTS}
    for name, fact in facts.items():
        if name in bank_specs:
            comparison = _compare_bank_rows(bank_specs[name], sources[name], fact)
        else:
            comparison = compare_rows(sources[name], fact, weight=F.col("copies"))
        counts = comparison.agg(
            F.lit(name).alias("table_name"),
            F.sum("source_rows").alias("source_rows"),
            F.sum("target_rows").alias("fact_rows"),
            F.sum("only_in_source").alias("only_in_source"),
            F.sum("only_in_target").alias("only_in_fact"),
        )
        comparisons.append(counts)
    return reduce(DataFrame.unionByName, comparisons).fillna(0)


def reconcile_stage_to_fact(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare every field of the four stored facts with their staged inputs, in both directions.

    This is the only check that detects an amount changing by 0.0001. It validates the facts as read back from
    storage, so without a ``warehouse`` it writes them to a scratch folder first.
    """
    if warehouse:
        mart = Mart(spark, warehouse)
        staged = read_staging_tables(mart)
        facts = {name: mart.fact(name) for name in FACT_COLUMNS}
    else:
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        staged, facts = {}, {}
        for kind, (schema, type_rows) in NATIONAL_SHEETS.items():
            raw = spark.read.schema(schema).parquet(f"{data_dir}/raw_{kind}.parquet")
            staged[f"stage_{kind}"] = type_rows(raw).accepted
        for macro in MACRO_FACTS:
            spec = macro.bank_fact
            staged[spec.staging], derived = _stage_and_derive(
                spec, spec.read_raw(spark, data_dir), mapping
            )
            facts[spec.name] = stored(derived)
            aligned = macro.align(
                facts[spec.name], staged["stage_rates"], staged[macro.prices]
            )
            facts[macro.name] = stored(aligned.accepted)

    status = F.when(
        F.greatest("only_in_source", "only_in_fact") == 0, "PASS"
    ).otherwise("FAIL")
    return count_differences(build_fact_sources(staged, facts), facts).withColumn(
        "status", status
    )


def unloaded_monthly_rows(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the staged monthly rows that were not loaded into the fact, with the surplus count for each.

    Use this to investigate a failed reconciliation: it lists superseded, incomplete, mid-month and duplicate rows.
    """
    if warehouse:
        mart = Mart(spark, warehouse)
        staged = mart.staged("stage_bank_monthly")
        fact = mart.fact("fact_bank_monthly")
        comparison = compare_by_digest(
            staged, fact, ["report_date"], weight=F.col("copies")
        )
    else:
        raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
            f"{data_dir}/raw_bank_monthly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        comparison = compare_rows(
            *_stage_and_derive(MONTHLY_FACT, raw, mapping), weight=F.col("copies")
        )

    unloaded = comparison.filter(F.col("only_in_source") > 0)
    return unloaded.select(
        *MONTHLY_FACT_COLUMNS, F.col("only_in_source").alias("surplus")
    )


def reconcile_detail_staging(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compare every cell of the wide category sheets with the long staged table, per workbook, in both directions.

    Blank cells are included. Cells quarantined during staging are counted in ``only_in_sheets``. The check validates
    the table as read back from storage, so without a ``warehouse`` the sheets are staged first.
    """
    detail = spark.read.schema(RAW_CPI_DETAIL).parquet(
        f"{data_dir}/raw_cpi_detail.parquet"
    )
    if warehouse:
        staged = Mart(spark, warehouse).staged("stage_cpi_detail")
    else:
        staged = stage_cpi_detail(spark, data_dir)

    cells = unpivot_detail(
        detail, extract_series_columns(detail).drop("first_column_no", "place")
    ).withColumns(
        {
            "report_date": F.last_day("row_date"),
            "source_sheet": F.col("sheet"),
            "metric_value": to_number("raw_value"),
        }
    )
    workbook_counts = (
        compare_by_digest(cells, staged, ["workbook", "report_date"])
        .groupBy("workbook")
        .agg(
            F.sum("source_rows").alias("sheet_cells"),
            F.sum("target_rows").alias("staged_cells"),
            F.sum("only_in_source").alias("only_in_sheets"),
            F.sum("only_in_target").alias("only_in_staging"),
        )
    )
    is_reconciled = F.greatest("only_in_sheets", "only_in_staging") == 0
    return workbook_counts.withColumn(
        "status", F.when(is_reconciled, "PASS").otherwise("FAIL")
    )


# Model-level audits


def model_inventory(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Count the rows and keys of each model table. A table passes if it is non-empty with unique, non-null keys."""
    if warehouse:
        model = Mart(spark, warehouse).model()
    else:
        model = derive_star_schema(spark, data_dir, release, keys_only=True)

    inventories = []
    for name, key_columns in MODEL_KEYS.items():
        has_null = reduce(or_, map(F.isnull, key_columns))
        key_counts = model[name].groupBy(*key_columns).count()
        inventory = key_counts.agg(
            F.lit(name).alias("table_name"),
            F.sum("count").alias("row_count"),
            F.count_if(~has_null).alias("unique_keys"),
            F.sum(F.when(has_null, F.col("count"))).alias("null_key_rows"),
        )
        inventories.append(inventory)
    valid = (F.col("row_count") > 0) & (F.col("row_count") == F.col("unique_keys"))
    status = F.when(valid, "PASS").otherwise("FAIL")
    return (
        reduce(DataFrame.unionByName, inventories)
        .fillna(0)
        .withColumn("status", status)
    )


def relationship_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Check the referential integrity of the six dimension-to-fact relationships in the star schema.

    A null or duplicate dimension key fails that dimension's relationships even if no fact row references it.
    """
    if warehouse:
        model = Mart(spark, warehouse).model()
    else:
        model = derive_star_schema(spark, data_dir, release, keys_only=True)

    fact_rows = F.col("fact_rows")
    parent_rows = F.col("parent_rows")
    audits = []
    for parent_name, parent_key, fact_name, fact_key in LINKS:
        fk_counts = (
            model[fact_name]
            .groupBy(F.col(fact_key).alias("fact_key"))
            .agg(F.count("*").alias("fact_rows"))
        )
        pk_counts = (
            model[parent_name]
            .groupBy(F.col(parent_key).alias("key"))
            .agg(F.count("*").alias("parent_rows"))
        )
        audit = fk_counts.join(
            pk_counts, F.col("fact_key") == F.col("key"), "full"
        ).agg(
            F.lit(parent_name).alias("parent_name"),
            F.lit(fact_name).alias("fact_name"),
            F.sum(fact_rows).alias("fact_rows"),
            F.sum(fact_rows * F.coalesce(parent_rows, F.lit(1))).alias("joined_rows"),
            F.sum(F.when(parent_rows.isNull(), fact_rows)).alias("unmatched_rows"),
            F.count_if(
                (parent_rows > 1) | (parent_rows.isNotNull() & F.isnull("key"))
            ).alias("bad_parent_keys"),
        )
        audits.append(audit)
    valid = (
        (fact_rows > 0)
        & (fact_rows == F.col("joined_rows"))
        & (F.greatest("unmatched_rows", "bad_parent_keys") == 0)
    )
    return (
        reduce(DataFrame.unionByName, audits)
        .fillna(0)
        .withColumn("status", F.when(valid, "PASS").otherwise("FAIL"))
    )


def star_join_audit(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Check that joining each bank fact to both dimensions and its macro fact neither drops nor duplicates rows.

    Returns one row per frequency. A macro row with null measures still matches; only a missing row is unmatched.
    """
    if warehouse:
        model = Mart(spark, warehouse).model()
    else:
        model = derive_star_schema(spark, data_dir, release, keys_only=True)

    bank_counts = (
        model["dim_bank"].groupBy("bank_code").agg(F.count("*").alias("bank_partners"))
    )
    date_counts = (
        model["dim_date"].groupBy(F.col("calendar_date").alias("report_date")).count()
    )
    date_counts = date_counts.withColumnRenamed("count", "date_partners")
    match_columns = ["bank_partners", "date_partners", "macro_partners"]
    # Default a missing match count to 1, since a left join preserves unmatched rows.
    joined_rows = reduce(
        mul, [F.coalesce(column, F.lit(1)) for column in match_columns], F.col("count")
    )

    audits = []
    for frequency in ["monthly", "quarterly"]:
        macro_counts = (
            model[f"fact_macro_{frequency}"]
            .groupBy("report_date")
            .agg(F.count("*").alias("macro_partners"))
        )
        # The date lookups are small enough to broadcast, whereas the bank lookup grows with the data.
        key_counts = (
            model[f"fact_bank_{frequency}"]
            .groupBy(*BANK_KEY)
            .count()
            .join(F.broadcast(date_counts), "report_date", "left")
            .join(F.broadcast(macro_counts), "report_date", "left")
            .join(bank_counts, "bank_code", "left")
        )
        audit = key_counts.agg(
            F.lit(frequency).alias("scope_name"),
            F.sum("count").alias("bank_rows"),
            F.sum(joined_rows).alias("joined_rows"),
            F.sum(F.when(reduce(or_, map(F.isnull, match_columns)), joined_rows)).alias(
                "unmatched_rows"
            ),
            F.count_if(joined_rows > 1).alias("duplicate_joined_keys"),
        )
        audits.append(audit)
    bank_rows = F.col("bank_rows")
    max_issue_count = F.greatest("unmatched_rows", "duplicate_joined_keys")
    valid = (
        (bank_rows > 0) & (bank_rows == F.col("joined_rows")) & (max_issue_count == 0)
    )
    return (
        reduce(DataFrame.unionByName, audits)
        .fillna(0)
        .withColumn("status", F.when(valid, "PASS").otherwise("FAIL"))
    )
