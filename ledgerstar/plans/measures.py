"""Evaluate the report measures for all saved selections in one batch.

A selection filters the bank dimension and the calendar. Balances are semi-additive: they can be summed across banks
but not across dates, so a measure sums only the rows on the latest date that matches the selection. A selection with
no matching facts still gets a row, with nulls rather than zeros.

Selections are never cross joined with banks or dates. Their date filters resolve to a single period key, "all banks"
is an extra member with pre-aggregated totals, and the facts are reduced to the closing row of each period. This leaves
an equi-join with one row per listed bank, and adaptive query execution handles the skew when many selections list the
same bank. Only tables with a few rows per month are broadcast.

Each job reads the model from ``warehouse`` if given, and otherwise derives the facts it needs from the raw tables.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.conversions import in_billions
from ledgerstar.layout import (
    BANK_KEY,
    BANK_MAPPING,
    MACRO_MEASURES,
    MONTHLY_AMOUNTS,
    RAW_BANK_MONTHLY,
    RAW_BANK_QUARTERLY,
    RAW_CPI_MONTHLY,
    RAW_RATES,
    RELEASE,
    REPORTED_RATIOS,
    REPORT_SELECTIONS,
    SNAPSHOT_CUTOFF,
    Release,
)
from ledgerstar.operators import history
from ledgerstar.operators.mart import Mart
from ledgerstar.operators.publishing import read_table, create_scratch_folder
from ledgerstar.plans.facts import (
    BANK_FACTS,
    MONTHLY_FACT,
    QUARTERLY_FACT,
    BankFact,
    align_macro_monthly,
    build_calendar,
    build_fact_snapshots,
    build_monthly_fact_rows,
    build_quarterly_fact_rows,
)
from ledgerstar.plans.staging import (
    type_bank_monthly,
    type_bank_quarterly,
    type_cpi_monthly,
    type_rates,
)

# Period key for a selection without date filters. Year, quarter and month keys look like 2026, 20261 and 202607.
ALL_DATES = 0

HEADLINE_AMOUNTS = ["assets_million", "loans_million", "deposits_million"]

# Measures reported in billions, mapped to the fact columns they sum.
MONTHLY_MEASURES = {
    "total_assets": ["assets_million"],
    "total_loans": ["loans_million"],
    "total_deposits": ["deposits_million"],
    "housing_loans": ["owner_occupied_loans_million", "investment_loans_million"],
    "business_loans": ["business_loans_million"],
    "household_deposits": ["household_deposits_million"],
}
CAPITAL_MEASURES = {
    "cet1_capital": ["cet1_capital_million"],
    "risk_weighted_assets": ["rwa_million"],
}
AMOUNT_MEASURES = [*MONTHLY_MEASURES, *CAPITAL_MEASURES]
MEASURES = [
    *AMOUNT_MEASURES,
    "loan_to_deposit",
    "assets_yoy",
    *MACRO_MEASURES,
    *REPORTED_RATIOS,
]

# Absolute tolerances for comparing measures: in billions for amounts, as a fraction for ratios.
AMOUNT_TOLERANCE = 1e-8
RATIO_TOLERANCE = 1e-10


def _resolve_periods(selections: DataFrame, release: Release) -> DataFrame:
    """Resolve the three date filters of each selection to a single ``period`` key.

    The period is null if no calendar date matches, as with malformed or contradictory filters.
    """
    filter_cols = ["calendar_year", "year_quarter", "year_month"]
    period = (
        F.when(F.isnotnull("year_month"), F.min("year_month_sort"))
        .when(F.isnotnull("year_quarter"), F.min("year_quarter_sort"))
        .otherwise(F.coalesce("calendar_year", F.lit(ALL_DATES)))
    )
    # The cube yields every filter combination that matches at least one date, with null for an unset filter.
    periods = (
        build_calendar(selections.sparkSession, release)
        .cube(*filter_cols)
        .agg(period.alias("period"))
    )
    join_cond = [
        selections[column].eqNullSafe(periods[column]) for column in filter_cols
    ]
    return selections.join(F.broadcast(periods), join_cond, "left").select(
        "selection_id", "bank_codes", "period"
    )


def _periods_containing(day: Column, release: Release) -> Column:
    """Return the keys of all periods containing ``day``. A date outside the calendar only belongs to ``ALL_DATES``."""
    year, all_dates = F.year(day), F.lit(ALL_DATES)
    periods = F.array(
        all_dates, year, year * 10 + F.quarter(day), year * 100 + F.month(day)
    )
    return F.when(
        day.between(release.calendar_start, release.calendar_end), periods
    ).otherwise(F.array(all_dates))


def _explode_members(selections: DataFrame) -> DataFrame:
    """Explode each selection into one row per distinct bank code, as ``member``. A null member means all banks."""
    all_banks = F.array(F.lit(None).cast("string"))
    codes = F.coalesce(F.array_except("bank_codes", all_banks), all_banks)
    return selections.withColumn("member", F.explode(codes)).drop("bank_codes")


def _closing_rows(
    rows: DataFrame, series: Sequence[str], release: Release
) -> DataFrame:
    """Return the latest row of each series in each ``period``.

    A row is the closing row of a period if the next row of its series is not in that period. A series has at most
    one row per month end, which bounds the window partition size.
    """
    report_date = F.col("report_date")
    next_date = F.col("next_date")
    row_periods = _periods_containing(report_date, release)
    closed_periods = F.when(next_date.isNull(), row_periods).otherwise(
        F.array_except(row_periods, _periods_containing(next_date, release))
    )
    with_next = rows.withColumn(
        "next_date",
        F.lead(report_date).over(Window.partitionBy(*series).orderBy(report_date)),
    )
    return with_next.withColumn("period", F.explode(closed_periods)).drop("next_date")


def _closing_totals(
    fact: DataFrame,
    selections: DataFrame,
    amounts: Sequence[str],
    release: Release,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum ``amounts`` on each selection's latest matching ``report_date``, omitting selections that match no facts.

    Any bank's row on that date is also its closing row for the period, so only closing rows need to be joined.
    """
    sums = [F.sum(amount).alias(amount) for amount in amounts]
    all_banks = fact.groupBy(*by, "report_date").agg(*sums)
    closing = _closing_rows(
        fact.unionByName(all_banks, allowMissingColumns=True),
        [*by, "bank_code"],
        release,
    )
    members = _explode_members(selections).withColumnRenamed(
        "period", "selected_period"
    )
    join_cond = F.col("member").eqNullSafe(F.col("bank_code")) & (
        F.col("selected_period") == F.col("period")
    )
    return (
        members.join(closing, join_cond)
        .groupBy("selection_id", *by, "report_date")
        .agg(*sums)
        .groupBy("selection_id", *by)
        .agg(F.max(F.struct("report_date", *amounts)).alias("latest"))
        .select("selection_id", *by, "latest.*")
    )


def _with_annual_growth(
    totals: DataFrame,
    fact: DataFrame,
    selections: DataFrame,
    release: Release,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``prior_date``, ``prior_million`` and ``assets_yoy`` to closing totals.

    The prior-year total is taken exactly twelve month ends earlier, applying the bank filter but not the period filter.
    It may cover different banks than the closing total, and there is no fallback to a nearby month.
    """
    assets = fact.select(*by, *BANK_KEY, "assets_million")
    all_banks = assets.groupBy(*by, "report_date").agg(
        F.sum("assets_million").alias("assets_million")
    )
    prior_assets = assets.unionByName(all_banks, allowMissingColumns=True).alias(
        "earlier"
    )

    members = _explode_members(
        totals.join(selections.select("selection_id", "bank_codes"), "selection_id")
    )
    members = members.withColumn(
        "prior_date", F.last_day(F.add_months("report_date", -12))
    ).alias("closing")
    prior_date = F.col("prior_date")
    valid_prior_date = F.when(
        prior_date.between(release.calendar_start, release.calendar_end), prior_date
    )
    join_cond = [
        F.col("member").eqNullSafe(F.col("earlier.bank_code")),
        valid_prior_date == F.col("earlier.report_date"),
        *[F.col(f"closing.{column}") == F.col(f"earlier.{column}") for column in by],
    ]
    with_prior = (
        members.join(prior_assets, join_cond, "left")
        .groupBy(*[f"closing.{column}" for column in totals.columns], "prior_date")
        .agg(F.sum("earlier.assets_million").alias("prior_million"))
    )
    change = F.col("assets_million") - F.col("prior_million")
    return with_prior.withColumn(
        "assets_yoy", F.try_divide(change.cast("double"), "prior_million")
    )


def closing_balances(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Compute the six monthly balances, in billions, and the loan-to-deposit ratio for each saved selection.

    Returns one row per selection. The ratio is computed from the totals, so it is weighted by bank size.
    """
    if warehouse:
        fact = Mart(spark, warehouse).fact("fact_bank_monthly")
    else:
        raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
            f"{data_dir}/raw_bank_monthly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        fact = build_monthly_fact_rows(raw, mapping)
    selections = spark.read.schema(REPORT_SELECTIONS).parquet(
        f"{data_dir}/report_selections.parquet"
    )

    return _monthly_balances(fact, selections, release)


def _measures_in_billions(measures: Mapping[str, Sequence[str]]) -> list[Column]:
    return [
        in_billions(reduce(add, map(F.col, amounts))).alias(measure)
        for measure, amounts in measures.items()
    ]


def _monthly_balances(
    fact: DataFrame, selections: DataFrame, release: Release
) -> DataFrame:
    totals = _closing_totals(
        fact, _resolve_periods(selections, release), list(MONTHLY_AMOUNTS), release
    )
    return selections.join(totals, "selection_id", "left").select(
        "selection_id",
        "report_date",
        *_measures_in_billions(MONTHLY_MEASURES),
        F.try_divide(F.col("loans_million").cast("double"), "deposits_million").alias(
            "loan_to_deposit"
        ),
    )


def capital_balances(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Compute closing CET1 capital and risk-weighted assets, in billions, for each saved selection.

    Returns one row per selection. The figures are quarterly, so a month that is not a quarter end yields nulls.
    """
    if warehouse:
        fact = Mart(spark, warehouse).fact("fact_bank_quarterly")
    else:
        raw = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
            f"{data_dir}/raw_bank_quarterly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        fact = build_quarterly_fact_rows(
            raw, mapping, ["cet1_capital_million", "rwa_million"]
        )
    selections = spark.read.schema(REPORT_SELECTIONS).parquet(
        f"{data_dir}/report_selections.parquet"
    )

    return _capital_balances(fact, selections, release)


def _capital_balances(
    fact: DataFrame, selections: DataFrame, release: Release
) -> DataFrame:
    amounts = [amount for (amount,) in CAPITAL_MEASURES.values()]
    totals = _closing_totals(
        fact, _resolve_periods(selections, release), amounts, release
    )
    joined = selections.join(totals, "selection_id", "left")
    return joined.select(
        "selection_id", "report_date", *_measures_in_billions(CAPITAL_MEASURES)
    )


def assets_yoy(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Compute the year-over-year growth of closing assets, as a fraction, for each saved selection.

    Returns one row per selection, including the two totals and dates that were compared.
    """
    if warehouse:
        fact = Mart(spark, warehouse).fact("fact_bank_monthly")
    else:
        raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
            f"{data_dir}/raw_bank_monthly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        # Materialize the fact to avoid recomputing it: the closing and prior-year totals each read it twice.
        fact_path = f"{create_scratch_folder(spark)}/fact"
        build_monthly_fact_rows(raw, mapping, ["assets_million"]).write.parquet(
            fact_path
        )
        fact = spark.read.parquet(fact_path)
    selections = spark.read.schema(REPORT_SELECTIONS).parquet(
        f"{data_dir}/report_selections.parquet"
    )

    return _asset_growth(fact, selections, release)


def _asset_growth(
    fact: DataFrame, selections: DataFrame, release: Release
) -> DataFrame:
    totals = _closing_totals(
        fact, _resolve_periods(selections, release), ["assets_million"], release
    )
    growth = _with_annual_growth(totals, fact, selections, release)
    return selections.join(growth, "selection_id", "left").select(
        "selection_id",
        "report_date",
        in_billions("assets_million").alias("total_assets"),
        "prior_date",
        in_billions("prior_million").alias("prior_assets"),
        "assets_yoy",
    )


def selection_peer_share(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Compute each saved selection's closing balances as a share of the total for all mapped banks on the same date.

    Returns one row per selection. The denominator ignores the bank filter; otherwise every share would be 1.
    """
    if warehouse:
        fact = Mart(spark, warehouse).fact("fact_bank_monthly")
    else:
        raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
            f"{data_dir}/raw_bank_monthly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        fact = build_monthly_fact_rows(raw, mapping, HEADLINE_AMOUNTS)
    selections = spark.read.schema(REPORT_SELECTIONS).parquet(
        f"{data_dir}/report_selections.parquet"
    )

    totals = _closing_totals(
        fact, _resolve_periods(selections, release), HEADLINE_AMOUNTS, release
    )
    market = fact.groupBy("report_date").agg(
        *[F.sum(amount).alias(f"all_{amount}") for amount in HEADLINE_AMOUNTS]
    )
    shares = totals.join(F.broadcast(market), "report_date").select(
        "selection_id",
        "report_date",
        *[
            F.try_divide(F.col(amount).cast("double"), f"all_{amount}").alias(
                amount.replace("_million", "_share")
            )
            for amount in HEADLINE_AMOUNTS
        ],
    )
    return selections.select("selection_id").join(shares, "selection_id", "left")


def macro_measures(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Return the three interest rates and annual inflation, as fractions, for each saved selection.

    These are national figures, so the bank filter has no effect. All four come from the latest selected month;
    missing values are not forward-filled from earlier months.
    """
    if warehouse:
        macro = Mart(spark, warehouse).fact("fact_macro_monthly")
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
        fact = build_monthly_fact_rows(raw, mapping)
        macro = align_macro_monthly(
            fact, type_rates(raw_rates).accepted, type_cpi_monthly(raw_cpi).accepted
        ).accepted
    selections = spark.read.schema(REPORT_SELECTIONS).parquet(
        f"{data_dir}/report_selections.parquet"
    )

    return _macro_fractions(macro, selections, release)


def _macro_fractions(
    macro: DataFrame, selections: DataFrame, release: Release
) -> DataFrame:
    fractions = [
        (F.col(f"{measure}_pct") / 100).cast("double").alias(measure)
        for measure in MACRO_MEASURES
    ]
    closing = (
        macro.withColumn(
            "period", F.explode(_periods_containing(F.col("report_date"), release))
        )
        .groupBy("period")
        .agg(F.max(F.struct("report_date", *fractions)).alias("latest"))
    )
    resolved = _resolve_periods(selections, release)
    return resolved.join(F.broadcast(closing), "period", "left").select(
        "selection_id", "latest.*"
    )


def _count_selected_banks(selections: DataFrame, mapping: DataFrame) -> DataFrame:
    """Count the mapped banks of each selection that has any, and set ``bank_code`` if there is exactly one."""
    # The rollup's grand total row has a null member, so it matches the "all banks" selections.
    codes = (
        mapping.select("bank_code", F.col("bank_code").alias("known_member"))
        .dropna()
        .distinct()
    )
    counts = codes.rollup("known_member").agg(
        F.count("*").alias("banks"), F.min("bank_code").alias("bank_code")
    )
    return (
        _explode_members(selections)
        .join(counts, F.col("member").eqNullSafe(F.col("known_member")))
        .groupBy("selection_id")
        .agg(
            F.sum("banks").alias("selected_banks"),
            F.when(F.sum("banks") == 1, F.min("bank_code")).alias("bank_code"),
        )
    )


def single_bank_ratios(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Return the published capital and liquidity ratios for each saved selection with exactly one bank.

    Published ratios are non-additive. Banks are counted in the dimension, so selecting two banks yields null
    even if their ratios are equal or only one of them has reported.
    """
    if warehouse:
        fact = Mart(spark, warehouse).fact("fact_bank_quarterly")
        mapping = read_table(spark, f"{warehouse}/core/dim_bank")
    else:
        raw = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
            f"{data_dir}/raw_bank_quarterly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        fact = build_quarterly_fact_rows(raw, mapping, REPORTED_RATIOS)
    selections = spark.read.schema(REPORT_SELECTIONS).parquet(
        f"{data_dir}/report_selections.parquet"
    )

    return _published_ratios(fact, mapping, selections, release)


def _published_ratios(
    fact: DataFrame, mapping: DataFrame, selections: DataFrame, release: Release
) -> DataFrame:
    closing = _closing_rows(fact, ["bank_code"], release)
    return (
        _resolve_periods(selections, release)
        .join(_count_selected_banks(selections, mapping), "selection_id", "left")
        .join(closing, ["bank_code", "period"], "left")
        .select("selection_id", "selected_banks", "report_date", *REPORTED_RATIOS)
        .fillna({"selected_banks": 0})
    )


def evaluate_measures(
    model: Mapping[str, DataFrame],
    selections: DataFrame,
    measures: Collection[str],
    release: Release = RELEASE,
) -> DataFrame:
    """Evaluate the requested ``MEASURES`` for each selection, using the same code path as the reports.

    Returns ``selection_id``, ``measure`` and ``value``. Only the fact tables needed by those measures are read.
    """
    monthly = model["fact_bank_monthly"]
    quarterly = model["fact_bank_quarterly"]
    measure_groups = [
        _monthly_balances(monthly, selections, release),
        _asset_growth(monthly, selections, release).drop("total_assets"),
        _macro_fractions(model["fact_macro_monthly"], selections, release),
        _capital_balances(quarterly, selections, release),
        _published_ratios(quarterly, model["dim_bank"], selections, release),
    ]
    long_dfs = [
        selections.select(
            "selection_id", F.lit("").alias("measure"), F.lit(0.0).alias("value")
        ).limit(0)
    ]
    for df in measure_groups:
        if measure_cols := [
            F.col(name).cast("double") for name in df.columns if name in measures
        ]:
            long_dfs.append(
                df.select("selection_id", *measure_cols).unpivot(
                    "selection_id", None, "measure", "value"
                )
            )
    return reduce(DataFrame.unionByName, long_dfs)


def selection_trends(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Compute monthly balance trends for each saved selection, applying its bank filter but not its date filters.

    Returns one row per selection and month in which any of its banks has a fact row. ``bank_count`` helps identify
    step changes caused only by a bank entering or leaving the data.
    """
    if warehouse:
        fact = Mart(spark, warehouse).fact("fact_bank_monthly")
    else:
        raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
            f"{data_dir}/raw_bank_monthly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        fact = build_monthly_fact_rows(raw, mapping, HEADLINE_AMOUNTS)
    selections = spark.read.schema(REPORT_SELECTIONS).parquet(
        f"{data_dir}/report_selections.parquet"
    )

    in_calendar = F.col("report_date").between(
        release.calendar_start, release.calendar_end
    )
    fact = fact.filter(in_calendar).withColumn("bank_count", F.lit(1))
    sums = [F.sum(column).alias(column) for column in ["bank_count", *HEADLINE_AMOUNTS]]
    balances = fact.unionByName(
        fact.groupBy("report_date").agg(*sums), allowMissingColumns=True
    )

    # Many selections share the same banks, so aggregate once per distinct bank list and join the result back.
    codes = F.array_sort(F.array_distinct("bank_codes"))
    bank_lists = selections.groupBy(codes.alias("codes")).agg(
        F.min("selection_id").alias("list_id")
    )
    selection_to_list = selections.join(
        bank_lists, codes.eqNullSafe(F.col("codes"))
    ).select("selection_id", "list_id")
    # The join partitions by bank, so each task sees nearly every list. Partial aggregation would buffer a row per list
    # and month with little reduction, so first repartition by the grouping key, which has at most one row per bank.
    trends = (
        _explode_members(bank_lists.withColumnRenamed("codes", "bank_codes"))
        .join(balances, F.col("member").eqNullSafe(F.col("bank_code")))
        .repartition("list_id", "report_date")
        .groupBy("list_id", "report_date")
        .agg(*sums)
    )
    return selection_to_list.join(trends, "list_id").select(
        "selection_id",
        "report_date",
        "bank_count",
        in_billions("assets_million").alias("total_assets"),
        in_billions("loans_million").alias("total_loans"),
        in_billions("deposits_million").alias("total_deposits"),
    )


def _stack_snapshots(
    spec: BankFact, staged: DataFrame, cutoff: datetime, value_cols: Sequence[str]
) -> DataFrame:
    """Stack a fact's current and pinned rows, labelled by ``snapshot``, so measures can be computed for both at once.

    The result is materialized because the measures read it several times.
    """
    path = f"{create_scratch_folder(staged.sparkSession)}/snapshots"
    snapshots = build_fact_snapshots(spec, staged, cutoff, value_cols)
    stacked = snapshots.unpivot(BANK_KEY, ["current", "pinned"], "snapshot", "values")
    stacked.filter(F.isnotnull("values")).select(
        "snapshot", *BANK_KEY, "values.*"
    ).write.parquet(path)
    return staged.sparkSession.read.parquet(path)


def _compare_snapshots(
    measure_dfs: Sequence[DataFrame], amounts: Sequence[str]
) -> DataFrame:
    """Compare each measure's current and pinned values within a tolerance and assign a PASS or FAIL status.

    Each input must contain every ``selection_id``, with a ``snapshot`` column and one column per measure.
    """
    snapshot = F.col("snapshot")
    value = F.col("value").cast("double")
    key = ["selection_id", "snapshot"]
    long_dfs = [
        df.unpivot(key, None, "measure", "value").withColumn("value", value)
        for df in measure_dfs
    ]
    compared = (
        reduce(DataFrame.unionByName, long_dfs)
        .groupBy("selection_id", "measure")
        .agg(
            F.max(F.when(snapshot == "current", value)).alias("actual_value"),
            F.max(F.when(snapshot == "pinned", value)).alias("expected_value"),
        )
    )
    actual = F.col("actual_value")
    expected = F.col("expected_value")
    tolerance = F.when(F.col("measure").isin(*amounts), AMOUNT_TOLERANCE).otherwise(
        RATIO_TOLERANCE
    )
    unchanged = actual.eqNullSafe(expected) | (F.abs(actual - expected) < tolerance)
    return compared.withColumn("status", F.when(unchanged, "PASS").otherwise("FAIL"))


def measure_assertions(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: datetime = SNAPSHOT_CUTOFF,
    release: Release = RELEASE,
) -> DataFrame:
    """Check the headline measures of each saved selection against their values just before ``cutoff``.

    A failure means that the saved report has changed since the cutoff. Null equals only null, never zero.
    """
    if warehouse:
        staged = history.read_versions(Mart(spark, warehouse), MONTHLY_FACT.name)
    else:
        raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
            f"{data_dir}/raw_bank_monthly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        staged = type_bank_monthly(raw, mapping.distinct()).accepted
    selections = spark.read.schema(REPORT_SELECTIONS).parquet(
        f"{data_dir}/report_selections.parquet"
    )

    fact = _stack_snapshots(MONTHLY_FACT, staged, cutoff, HEADLINE_AMOUNTS)
    totals = _closing_totals(
        fact,
        _resolve_periods(selections, release),
        HEADLINE_AMOUNTS,
        release,
        by=["snapshot"],
    )
    growth = _with_annual_growth(totals, fact, selections, release, by=["snapshot"])
    measure_df = selections.join(growth, "selection_id", "left").select(
        "selection_id",
        "snapshot",
        in_billions("assets_million").cast("double").alias("total_assets"),
        F.try_divide(F.col("loans_million").cast("double"), "deposits_million").alias(
            "loan_to_deposit"
        ),
        "assets_yoy",
    )
    return _compare_snapshots([measure_df], amounts=["total_assets"])


def report_value_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: datetime = SNAPSHOT_CUTOFF,
    release: Release = RELEASE,
) -> DataFrame:
    """Check the other fourteen measures of each saved selection against their values just before ``cutoff``.

    Covers the balance, capital, macro and published-ratio measures that ``measure_assertions`` omits. Closing dates
    are resolved per snapshot, and each snapshot's macro months come from its own bank fact. Null equals only null, so
    the quarterly measures pass for a month that is not a quarter end as long as they remain null.
    """
    if warehouse:
        mart = Mart(spark, warehouse)
        staged_monthly, staged_quarterly = (
            history.read_versions(mart, spec.name) for spec in BANK_FACTS
        )
        mapping = read_table(spark, f"{warehouse}/core/dim_bank")
    else:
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
        raw_rates = spark.read.schema(RAW_RATES).parquet(
            f"{data_dir}/raw_rates.parquet"
        )
        raw_cpi = spark.read.schema(RAW_CPI_MONTHLY).parquet(
            f"{data_dir}/raw_cpi_monthly.parquet"
        )
        staged_monthly = type_bank_monthly(raw_monthly, mapping).accepted
        staged_quarterly = type_bank_quarterly(raw_quarterly, mapping).accepted
        rates = type_rates(raw_rates).accepted
        cpi = type_cpi_monthly(raw_cpi).accepted
    selections = spark.read.schema(REPORT_SELECTIONS).parquet(
        f"{data_dir}/report_selections.parquet"
    )

    balances = {
        "total_loans": F.col("loans_million"),
        "total_deposits": F.col("deposits_million"),
        "housing_loans": F.col("owner_occupied_loans_million")
        + F.col("investment_loans_million"),
        "business_loans": F.col("business_loans_million"),
        "household_deposits": F.col("household_deposits_million"),
    }
    capital = {
        "cet1_capital": "cet1_capital_million",
        "risk_weighted_assets": "rwa_million",
    }
    monthly = _stack_snapshots(
        MONTHLY_FACT, staged_monthly, cutoff, list(MONTHLY_AMOUNTS)
    )
    quarterly = _stack_snapshots(
        QUARTERLY_FACT, staged_quarterly, cutoff, [*capital.values(), *REPORTED_RATIOS]
    )
    resolved = _resolve_periods(selections, release)
    key = ["selection_id", "snapshot"]

    measure_dfs = []
    for fact, amounts, exprs in [
        (monthly, MONTHLY_AMOUNTS, balances),
        (quarterly, capital.values(), capital),
    ]:
        closing = _closing_totals(
            fact, resolved, list(amounts), release, by=["snapshot"]
        )
        joined = selections.join(closing, "selection_id", "left")
        measure_dfs.append(
            joined.select(
                *key,
                *[in_billions(expr).alias(measure) for measure, expr in exprs.items()],
            )
        )

    months = monthly.select("snapshot", "report_date").distinct()
    macro = (
        mart.fact("fact_macro_monthly")
        if warehouse
        else align_macro_monthly(months, rates, cpi).accepted
    )
    fractions = [
        (F.col(f"{measure}_pct") / 100).cast("double").alias(measure)
        for measure in MACRO_MEASURES
    ]
    closing_macro = (
        months.join(macro, "report_date")
        .withColumn(
            "period", F.explode(_periods_containing(F.col("report_date"), release))
        )
        .groupBy("snapshot", "period")
        .agg(F.max_by(F.struct(*fractions), "report_date").alias("latest"))
    )
    measure_dfs.append(
        resolved.join(F.broadcast(closing_macro), "period", "left").select(
            *key, "latest.*"
        )
    )
    measure_dfs.append(
        resolved.join(
            _count_selected_banks(selections, mapping), "selection_id", "left"
        )
        .join(
            _closing_rows(quarterly, ["snapshot", "bank_code"], release),
            ["bank_code", "period"],
            "left",
        )
        .select(*key, *REPORTED_RATIOS)
    )
    return _compare_snapshots(measure_dfs, amounts=[*balances, *capital])
