"""Datasets for the report pages and their filters.

Each page is returned in long format with a ``view_name`` column. Cards and bank comparisons are filtered by the
selected period and banks. Trends are filtered by bank and span the full calendar. Cards without data are kept with a
null value, whereas comparisons and trends drop null points; a missing period never falls back to another one. Only
the calendar and tables with one row per month are broadcast.

Each job reads the model stored in ``warehouse``. Without one, it derives the required facts from the raw tables.
The three bank pages support point-in-time queries via ``as_of``, using only data loaded before that timestamp.
"""

import re
from calendar import monthrange
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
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
    Release,
)
from ledgerstar.operators import history
from ledgerstar.operators.mart import Mart
from ledgerstar.operators.publishing import read_table
from ledgerstar.plans.facts import (
    align_macro_monthly,
    build_calendar,
    build_monthly_fact_rows,
    build_quarterly_fact_rows,
    derive_star_schema,
)
from ledgerstar.plans.staging import type_cpi_monthly, type_rates

REPORT_MONTH = "2026-07"
REPORT_QUARTER = "2026 Q1"

# Maps each measure (reported in billions) to the fact column it sums.
TOTALS = {
    "total_assets": "assets_million",
    "total_loans": "loans_million",
    "total_deposits": "deposits_million",
}
CAPITAL = {
    "cet1_capital": "cet1_capital_million",
    "risk_weighted_assets": "rwa_million",
}
VIEWS = ["card", "comparison", "trend"]
PAGE_COLUMNS = ["view_name", "bank_code", "report_date", "measure", "value"]


def parse_period_end(label: str) -> date:
    """Return the period end date for a month label like ``2026-07`` or a quarter label like ``2026 Q1``."""
    match = re.fullmatch(r"([0-9]{4})(?:-(0[1-9]|1[0-2])| Q([1-4]))", label)
    if not match:
        raise ValueError(
            f"{label!r} is neither a month like '2026-07' nor a quarter like '2026 Q1'"
        )
    year = int(match[1])
    month = int(match[2]) if match[2] else 3 * int(match[3])
    return date(year, month, monthrange(year, month)[1])


def _filter_loaded_before(raw: DataFrame, cutoff: datetime | None) -> DataFrame:
    return raw.filter(F.col("loaded_at") < cutoff) if cutoff else raw


def overview_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    month: str = REPORT_MONTH,
    banks: Sequence[str] | None = None,
    release: Release = RELEASE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the overview page: five KPI cards, assets and year-over-year growth by bank, and three balance trends.

    Balances are in billions and ratios are fractions. If ``banks`` is None, all banks are included.
    """
    if warehouse:
        fact = history.as_of(Mart(spark, warehouse), "fact_bank_monthly", as_of)
    else:
        raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
            f"{data_dir}/raw_bank_monthly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        fact = build_monthly_fact_rows(
            _filter_loaded_before(raw, as_of), mapping, list(TOTALS.values())
        )

    report_date = F.col("report_date")
    month_end = F.lit(parse_period_end(month))
    prior_year_date = F.last_day(F.add_months(month_end, -12))
    fact = fact.filter(
        report_date.between(release.calendar_start, release.calendar_end)
    )
    if banks is not None:
        fact = fact.filter(F.col("bank_code").isin(*banks))

    # Explode rows by view to aggregate the page in one pass. The placeholder row preserves cards with no data.
    view = F.col("view_name")
    measure = F.col("measure")
    views = F.when(
        report_date.isin(month_end, prior_year_date), F.lit(VIEWS)
    ).otherwise(F.lit(["trend"]))
    placeholder = spark.range(1, numPartitions=1).select(
        F.lit("card").alias("view_name")
    )
    group_bank = F.when(view == "comparison", F.col("bank_code"))
    group_date = F.when(view == "trend", report_date).otherwise(month_end)

    assets, loans, deposits = (
        F.sum(F.when(report_date == group_date, F.col(amount)))
        for amount in TOTALS.values()
    )
    prior_assets = F.sum(
        F.when(report_date == prior_year_date, F.col("assets_million"))
    )
    is_charted = F.when(view == "trend", measure.isin(*TOTALS)).otherwise(
        measure.isin("total_assets", "assets_yoy")
    )
    return (
        fact.withColumn("view_name", F.explode(views))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy(view, group_bank.alias("bank_code"), group_date.alias("report_date"))
        .agg(
            in_billions(assets).alias("total_assets"),
            in_billions(loans).alias("total_loans"),
            in_billions(deposits).alias("total_deposits"),
            F.try_divide((assets - prior_assets).cast("double"), prior_assets).alias(
                "assets_yoy"
            ),
            F.try_divide(loans.cast("double"), deposits).alias("loan_to_deposit"),
        )
        .unpivot(["view_name", *BANK_KEY], None, "measure", "value")
        .filter((view == "card") | (is_charted & F.isnotnull("value")))
    )


def lending_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    month: str = REPORT_MONTH,
    banks: Sequence[str] | None = None,
    release: Release = RELEASE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the loans and deposits page: housing loans, business loans and household deposits in all three views.

    Values are in billions. Housing loans are the sum of owner-occupied and investment loans.
    """
    if warehouse:
        fact = history.as_of(Mart(spark, warehouse), "fact_bank_monthly", as_of)
    else:
        raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
            f"{data_dir}/raw_bank_monthly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        fact = build_monthly_fact_rows(_filter_loaded_before(raw, as_of), mapping)

    report_date = F.col("report_date")
    month_end = F.lit(parse_period_end(month))
    fact = fact.filter(
        report_date.between(release.calendar_start, release.calendar_end)
    )
    if banks is not None:
        fact = fact.filter(F.col("bank_code").isin(*banks))
    balances = {
        "housing_loans": F.col("owner_occupied_loans_million")
        + F.col("investment_loans_million"),
        "business_loans": F.col("business_loans_million"),
        "household_deposits": F.col("household_deposits_million"),
    }

    # Explode rows by view to aggregate the page in one pass. The placeholder row preserves cards with no data.
    view = F.col("view_name")
    views = F.when(report_date == month_end, F.lit(VIEWS)).otherwise(F.lit(["trend"]))
    placeholder = spark.range(1, numPartitions=1).withColumns(
        {"view_name": F.lit("card"), "report_date": month_end}
    )
    return (
        fact.withColumn("view_name", F.explode(views))
        .unionByName(placeholder, allowMissingColumns=True)
        .groupBy(
            view,
            F.when(view == "comparison", F.col("bank_code")).alias("bank_code"),
            report_date,
        )
        .agg(
            *[
                in_billions(F.sum(balance)).cast("double").alias(measure)
                for measure, balance in balances.items()
            ]
        )
        .unpivot(["view_name", *BANK_KEY], None, "measure", "value")
        .filter((view == "card") | F.isnotnull("value"))
    )


def macro_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    month: str = REPORT_MONTH,
    release: Release = RELEASE,
) -> DataFrame:
    """Build the macro page: cards and trends for three interest rates and annual inflation, as fractions.

    These are national figures, so the page has no bank filter.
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

    report_date = F.col("report_date")
    month_end = F.lit(parse_period_end(month))
    rates = macro.filter(
        report_date.between(release.calendar_start, release.calendar_end)
    ).select(
        report_date,
        *[
            (F.col(f"{name}_pct") / 100).cast("double").alias(name)
            for name in MACRO_MEASURES
        ],
    )

    cards = (
        rates.agg(
            *[
                F.max(F.when(report_date == month_end, F.col(name))).alias(name)
                for name in MACRO_MEASURES
            ]
        )
        .unpivot([], None, "measure", "value")
        .withColumns({"view_name": F.lit("card"), "report_date": month_end})
    )
    trends = (
        rates.unpivot("report_date", None, "measure", "value")
        .filter(F.isnotnull("value"))
        .withColumn("view_name", F.lit("trend"))
    )
    return cards.unionByName(trends).select(
        "view_name", "report_date", "measure", "value"
    )


def capital_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    quarter: str = REPORT_QUARTER,
    banks: Sequence[str] | None = None,
    release: Release = RELEASE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the capital and liquidity page: two capital cards, and three published ratios by bank and over time.

    The ratios are non-additive, so they are only reported per bank. They are not recomputed from the amounts.
    """
    if warehouse:
        fact = history.as_of(Mart(spark, warehouse), "fact_bank_quarterly", as_of)
    else:
        raw = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
            f"{data_dir}/raw_bank_quarterly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        fact = build_quarterly_fact_rows(
            _filter_loaded_before(raw, as_of),
            mapping,
            [*CAPITAL.values(), *REPORTED_RATIOS],
        )

    report_date = F.col("report_date")
    quarter_end = F.lit(parse_period_end(quarter))
    fact = fact.filter(
        report_date.between(release.calendar_start, release.calendar_end)
    )
    if banks is not None:
        fact = fact.filter(F.col("bank_code").isin(*banks))

    # Filter a stored fact for partition pruning. Leave a derived fact unfiltered so that all views reuse one shuffle.
    card_rows = fact.filter(report_date == quarter_end) if warehouse else fact
    totals = {
        measure: F.sum(F.when(report_date == quarter_end, F.col(amount)))
        for measure, amount in CAPITAL.items()
    }
    cards = (
        card_rows.agg(
            *[
                in_billions(total).cast("double").alias(measure)
                for measure, total in totals.items()
            ]
        )
        .unpivot([], None, "measure", "value")
        .withColumns({"view_name": F.lit("card"), "report_date": quarter_end})
    )
    views = F.when(
        report_date == quarter_end, F.lit(["comparison", "trend"])
    ).otherwise(F.lit(["trend"]))
    ratios = (
        fact.unpivot(BANK_KEY, REPORTED_RATIOS, "measure", "value")
        .filter(F.isnotnull("value"))
        .withColumn("value", F.col("value").cast("double"))
        .withColumn("view_name", F.explode(views))
    )
    return ratios.unionByName(cards, allowMissingColumns=True).select(*PAGE_COLUMNS)


def closing_balance_matrix(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Build a bank-by-year matrix of closing balances in which every subtotal uses its own closing date.

    A bank that has stopped reporting keeps its last balance in its own rows, but is excluded from totals with a
    later closing date. Totals are therefore selected from the monthly all-bank totals, not summed from the cells.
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
        fact = build_monthly_fact_rows(raw, mapping, list(TOTALS.values()))

    sum_columns = ["bank_count", *TOTALS.values()]
    in_calendar = F.col("report_date").between(
        release.calendar_start, release.calendar_end
    )
    fact = fact.filter(in_calendar).withColumn("bank_count", F.lit(1))
    monthly_totals = fact.groupBy("report_date").agg(
        *[F.sum(column).alias(column) for column in sum_columns]
    )
    closing_balances = (
        fact.unionByName(monthly_totals, allowMissingColumns=True)
        .groupBy("bank_code", F.year("report_date").alias("calendar_year"))
        .agg(F.max(F.struct("report_date", *sum_columns)).alias("closing"))
        .groupingSets(
            [["bank_code", "calendar_year"], ["bank_code"]],
            "bank_code",
            "calendar_year",
        )
        .agg(F.max("closing").alias("closing"))
        .select("bank_code", "calendar_year", "closing.*")
    )
    has_bank = F.isnotnull("bank_code")
    has_year = F.isnotnull("calendar_year")
    level = (
        F.when(has_bank & has_year, "BANK_YEAR")
        .when(has_bank, "BANK")
        .when(has_year, "YEAR")
        .otherwise("TOTAL")
    )
    return closing_balances.select(
        level.alias("level_name"),
        "bank_code",
        "calendar_year",
        "report_date",
        "bank_count",
        *[in_billions(amount).alias(measure) for measure, amount in TOTALS.items()],
        F.try_divide(F.col("loans_million").cast("double"), "deposits_million").alias(
            "loan_to_deposit"
        ),
    )


def period_label_order(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Return the month and quarter filter labels with their calendar order and closing assets.

    Alphabetical order would put April before January, so each label gets a ``position`` from its numeric sort key.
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
        fact = build_monthly_fact_rows(raw, mapping, ["assets_million"])

    monthly_totals = fact.groupBy("report_date").agg(
        in_billions(F.sum("assets_million")).alias("total_assets")
    )
    calendar_with_totals = build_calendar(spark, release).join(
        F.broadcast(monthly_totals),
        F.col("calendar_date") == F.col("report_date"),
        "left",
    )
    sort_keys = {
        "month_name": "month_number",
        "year_month": "year_month_sort",
        "year_quarter": "year_quarter_sort",
    }
    labels = [
        F.struct(
            F.lit(kind).alias("label_kind"),
            F.col(kind).alias("label"),
            F.col(key).cast("int").alias("sort_key"),
        )
        for kind, key in sort_keys.items()
    ]
    closing_df = (
        calendar_with_totals.select(
            "report_date", "total_assets", F.inline(F.array(*labels))
        )
        .groupBy("label_kind", "label", "sort_key")
        .agg(
            F.max("report_date").alias("report_date"),
            F.max_by("total_assets", "report_date").alias("total_assets"),
        )
    )
    position = F.row_number().over(Window.partitionBy("label_kind").orderBy("sort_key"))
    return closing_df.select(
        "label_kind",
        "label",
        "sort_key",
        position.alias("position"),
        "report_date",
        "total_assets",
    )


def measure_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    by: Sequence[str] = ("bank_code", "year_quarter"),
    period: str | None = None,
    banks: Sequence[str] | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Compute all seventeen report measures for each group, like a pivot table over the model.

    ``by`` accepts ``bank_code`` and any calendar columns. ``period`` filters to one year, quarter or month by label.
    Each group uses the values from its own latest month and latest quarter. Published ratios are populated only for
    single-bank groups, and macro measures are the same for all banks. Facts dated outside the calendar are included
    with null calendar columns, unless ``period`` is set.
    """
    if warehouse:
        mart = Mart(spark, warehouse)
        mapping = read_table(spark, f"{warehouse}/core/dim_bank")
        monthly = mart.fact("fact_bank_monthly")
        quarterly = mart.fact("fact_bank_quarterly")
        macro = mart.fact("fact_macro_monthly")
    else:
        model = derive_star_schema(spark, data_dir, release)
        mapping, macro = model["dim_bank"], model["fact_macro_monthly"]
        monthly, quarterly = model["fact_bank_monthly"], model["fact_bank_quarterly"]

    bank_keys = [column for column in by if column == "bank_code"]
    period_keys = [column for column in by if column != "bank_code"]
    calendar = build_calendar(spark, release)
    if period is not None:
        labels = [
            F.col(label).cast("string")
            for label in ["calendar_year", "year_quarter", "year_month"]
        ]
        calendar = calendar.filter(F.lit(period).isin(labels))
    date_lookup = F.broadcast(
        calendar.select(F.col("calendar_date").alias("report_date"), *period_keys)
    )
    join_type = "left" if period is None else "inner"
    if banks is not None:
        is_selected = F.col("bank_code").isin(*banks)
        mapping, monthly, quarterly = (
            table.filter(is_selected) for table in (mapping, monthly, quarterly)
        )

    # Look up prior-year assets before applying the period filter, which would drop the prior-year rows.
    yoy_window = Window.partitionBy(*bank_keys, F.month("report_date")).orderBy(
        F.year("report_date")
    )
    in_calendar = F.last_day(F.add_months("report_date", -12)).between(
        release.calendar_start, release.calendar_end
    )
    prior_assets = F.when(
        in_calendar, F.first("assets_million").over(yoy_window.rangeBetween(-1, -1))
    )
    balances = (
        monthly.groupBy(*bank_keys, "report_date")
        .agg(*[F.sum(amount).alias(amount) for amount in MONTHLY_AMOUNTS])
        .withColumn("prior_assets", prior_assets)
        .join(date_lookup, "report_date", join_type)
        .select(
            *by,
            F.struct(
                F.col("report_date").alias("month_end"),
                *MONTHLY_AMOUNTS,
                "prior_assets",
            ).alias("month"),
        )
    )
    capital = (
        quarterly.groupBy(*bank_keys, "report_date")
        .agg(
            *[
                in_billions(F.sum(amount)).alias(measure)
                for measure, amount in CAPITAL.items()
            ],
            *[F.max(ratio).alias(ratio) for ratio in REPORTED_RATIOS],
        )
        .join(date_lookup, "report_date", join_type)
        .select(
            *by,
            F.struct(
                F.col("report_date").alias("quarter_end"), *CAPITAL, *REPORTED_RATIOS
            ).alias("quarter"),
        )
    )
    closing_df = (
        balances.unionByName(capital, allowMissingColumns=True)
        .groupBy(*by)
        .agg(F.max("month").alias("month"), F.max("quarter").alias("quarter"))
    )

    rate_columns = [
        (F.col(f"{measure}_pct") / 100).cast("double").alias(measure)
        for measure in MACRO_MEASURES
    ]
    latest_macro = macro.join(date_lookup, "report_date", join_type).groupBy(
        *period_keys
    )
    latest_macro = latest_macro.agg(
        F.max_by(F.struct(*rate_columns), "report_date").alias("national")
    )
    if period_keys:
        # Use a struct as a null-safe join key, since period columns are null for dates outside the calendar.
        latest_macro = latest_macro.select(
            F.struct(*period_keys).alias("labels"), "national"
        )
        closing_df = closing_df.join(
            F.broadcast(latest_macro), F.struct(*period_keys) == F.col("labels"), "left"
        )
    else:
        closing_df = closing_df.withColumn("national", latest_macro.scalar())

    is_single_bank = (
        F.lit(True)
        if bank_keys
        else mapping.agg(F.count_distinct("bank_code")).scalar() == 1
    )
    housing_loans = F.col("owner_occupied_loans_million") + F.col(
        "investment_loans_million"
    )
    asset_growth = F.col("assets_million") - F.col("prior_assets")
    return closing_df.select(*by, "month.*", "quarter.*", "national.*").select(
        *by,
        "month_end",
        *[in_billions(amount).alias(measure) for measure, amount in TOTALS.items()],
        F.try_divide(F.col("loans_million").cast("double"), "deposits_million").alias(
            "loan_to_deposit"
        ),
        F.try_divide(asset_growth.cast("double"), "prior_assets").alias("assets_yoy"),
        in_billions(housing_loans).alias("housing_loans"),
        in_billions("business_loans_million").alias("business_loans"),
        in_billions("household_deposits_million").alias("household_deposits"),
        *MACRO_MEASURES,
        "quarter_end",
        *CAPITAL,
        *[
            F.when(is_single_bank, F.col(ratio)).alias(ratio)
            for ratio in REPORTED_RATIOS
        ],
    )
