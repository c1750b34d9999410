"""Descriptive peer and period-over-period comparisons of banks. They are not causal analyses or ratings.

Amounts are added and subtracted as decimals before division, and aggregate ratios are ratios of totals, never
averages of ratios. One date has too many banks for a single task, so peer comparisons broadcast per-date aggregates.
One bank has few dates, so comparisons over time use a window partitioned by bank.

Each job reads the model stored in ``warehouse``. Without one, it derives the facts that it needs from the raw tables.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.conversions import (
    AMOUNT_TOTAL_TYPE,
    in_billions,
    period_number,
)
from ledgerstar.layout import (
    BANK_KEY,
    BANK_MAPPING,
    MACRO_MEASURES,
    MONTH,
    MONTHLY_AMOUNTS,
    QUARTER,
    RAW_BANK_MONTHLY,
    RAW_BANK_QUARTERLY,
    RAW_CPI_MONTHLY,
    RAW_RATES,
    REPORTED_RATIOS,
)
from ledgerstar.operators.mart import Mart
from ledgerstar.operators.publishing import create_scratch_folder
from ledgerstar.plans.facts import (
    align_macro_monthly,
    build_monthly_fact_rows,
    build_quarterly_fact_rows,
)
from ledgerstar.plans.reports import REPORT_MONTH, parse_period_end
from ledgerstar.plans.staging import type_cpi_monthly, type_rates

MIX_FEATURES = ["housing_share", "business_share", "household_share"]
# K-means has converged once at most this fraction of banks would be reassigned to another cluster.
UNSETTLED_SHARE = 0.01


def _exact_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts so that equal ratios, such as 1.1 / 11 and 1.21 / 12.1, produce identical doubles.

    Both amounts are scaled to integers, which doubles represent exactly, so only the division introduces rounding.
    """
    return F.try_divide(
        F.rint(numerator.cast("double") * 10_000),
        F.rint(denominator.cast("double") * 10_000),
    )


def _with_global_row_number(rows: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a 1-based global row number, ``position``, sorted by ``order_by`` without using a single partition.

    A distributed sort range-partitions the data, so a row's position is its row number within its partition plus
    the row count of all preceding partitions. The sorted rows are materialized so that neither can change.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/sorted"
    sorted_rows = rows.orderBy(*order_by).withColumns(
        {"range_no": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
    )
    sorted_rows.write.parquet(path)
    sorted_rows = spark.read.schema(sorted_rows.schema).parquet(path)

    # The window and the broadcast hold only one row per sorted partition.
    partitions = sorted_rows.groupBy("range_no").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_position = F.sum("size").over(Window.orderBy("range_no"))
    offsets = partitions.select(
        "range_no", (last_position - F.col("last_serial")).alias("offset")
    )
    position = F.col("serial") + F.col("offset")
    return sorted_rows.join(F.broadcast(offsets), "range_no").select(
        *rows.columns, position.alias("position")
    )


# Peer comparisons


def peer_share(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute each bank's share of the monthly total across all mapped banks, for six balances.

    Unmapped institutions are not in the denominator, so these are shares of the peer group and not of the market.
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

    balances = {
        "assets": F.col("assets_million"),
        "loans": F.col("loans_million"),
        "deposits": F.col("deposits_million"),
        "housing": F.col("owner_occupied_loans_million")
        + F.col("investment_loans_million"),
        "business": F.col("business_loans_million"),
        "household_deposits": F.col("household_deposits_million"),
    }
    peer_totals = fact.groupBy("report_date").agg(
        *[
            F.sum(balance).cast("double").alias(f"all_{name}")
            for name, balance in balances.items()
        ]
    )
    return fact.join(F.broadcast(peer_totals), "report_date").select(
        *BANK_KEY,
        *[
            F.try_divide(balance, f"all_{name}").alias(f"{name}_share")
            for name, balance in balances.items()
        ],
    )


def asset_league_table(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    month: str = REPORT_MONTH,
) -> DataFrame:
    """Rank all banks by assets for one month, with peer share, year-over-year growth and display strings.

    Ties are broken by bank code. Numeric columns stay unrounded; the ``*_text`` columns are formatted for reports.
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

    report_date = F.col("report_date")
    month_end = F.lit(parse_period_end(month))
    prior_year_month_end = F.last_day(F.add_months(month_end, -12))
    banks = (
        fact.filter(report_date.isin(month_end, prior_year_month_end))
        .groupBy("bank_code")
        .agg(
            F.max(F.when(report_date == month_end, F.col("assets_million"))).alias(
                "assets"
            ),
            F.max(
                F.when(report_date == prior_year_month_end, F.col("assets_million"))
            ).alias("prior_assets"),
        )
        .filter(F.isnotnull("assets"))
    )
    ranked = _with_global_row_number(banks, [F.desc("assets"), F.asc("bank_code")])
    ranked = ranked.withColumn("all_assets", ranked.agg(F.sum("assets")).scalar())

    assets = F.col("assets")
    prior = F.col("prior_assets")
    # Round display strings from decimal ratios. Floating-point error can push a tie in the wrong direction, and
    # format_number on its own would use half-even rounding.
    ratios = {
        "share_text": F.try_divide(assets, "all_assets"),
        "yoy_text": F.try_divide(assets - prior, prior),
    }
    formatted_pct_cols = [
        F.coalesce(
            F.concat((F.round(ratio, 4) * 100).cast("decimal(30,2)"), F.lit("%")),
            F.lit("BLANK"),
        ).alias(name)
        for name, ratio in ratios.items()
    ]
    return ranked.select(
        "bank_code",
        F.col("position").cast("int"),
        in_billions(assets).alias("assets_bn"),
        F.try_divide(assets.cast("double"), "all_assets").alias("peer_share"),
        F.try_divide((assets - prior).cast("double"), prior).alias("assets_yoy"),
        F.format_number(F.round(in_billions(assets), 2), 2).alias("assets_text"),
        *formatted_pct_cols,
    )


def top_two_share(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Track concentration as the combined asset share of the two largest banks in every month.

    Ties are broken by bank code, so at most two banks are included.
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

    peer_totals = fact.groupBy("report_date").agg(
        F.count("*").alias("bank_count"),
        F.sum("assets_million").alias("all_assets_million"),
    )
    # Spark pushes the rank limit below the shuffle, so the window gets only two rows per task and month.
    rank_window = Window.partitionBy("report_date").orderBy(
        F.desc("assets_million"), "bank_code"
    )
    rank = F.col("place")
    top_two = (
        fact.withColumn("place", F.row_number().over(rank_window))
        .filter(rank <= 2)
        .groupBy("report_date")
        .agg(
            F.max(F.when(rank == 1, F.col("bank_code"))).alias("first_bank"),
            F.max(F.when(rank == 2, F.col("bank_code"))).alias("second_bank"),
            F.sum("assets_million").alias("top_assets_million"),
        )
    )
    return top_two.join(F.broadcast(peer_totals), "report_date").select(
        "report_date",
        "bank_count",
        "first_bank",
        "second_bank",
        "top_assets_million",
        "all_assets_million",
        F.try_divide(
            F.col("top_assets_million").cast("double"), "all_assets_million"
        ).alias("top_share"),
    )


def measure_leaders(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Return the banks with the highest and lowest value of each balance and ratio per report date, including ties.

    Different banks lead on different measures, which is why there is no overall ranking. Balances are in millions.
    """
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
        quarterly = build_quarterly_fact_rows(raw_quarterly, mapping, REPORTED_RATIOS)

    balances = monthly.select(
        *BANK_KEY,
        F.col("assets_million").alias("assets"),
        F.col("loans_million").alias("loans"),
        F.col("deposits_million").alias("deposits"),
        (
            F.col("owner_occupied_loans_million") + F.col("investment_loans_million")
        ).alias("housing_loans"),
        F.col("business_loans_million").alias("business_loans"),
        F.col("household_deposits_million").alias("household_deposits"),
    )
    values = balances.unpivot(BANK_KEY, None, "measure", "value").unionByName(
        quarterly.unpivot(BANK_KEY, REPORTED_RATIOS, "measure", "value")
    )
    extremes = (
        values.groupBy("report_date", "measure")
        .agg(F.max("value").alias("HIGHEST"), F.min("value").alias("LOWEST"))
        .unpivot(["report_date", "measure"], None, "side", "value")
    )
    leaders = values.join(F.broadcast(extremes), ["report_date", "measure", "value"])
    return leaders.select(
        "report_date",
        "measure",
        "side",
        "bank_code",
        F.col("value").cast("decimal(24,6)"),
    )


def peer_range(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the range of each reported ratio across banks per quarter, in percentage points.

    A quarter in which no bank has reported a ratio keeps its row, with a count of zero.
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
        fact = build_quarterly_fact_rows(raw, mapping, REPORTED_RATIOS)

    ratios = fact.unpivot(BANK_KEY, REPORTED_RATIOS, "measure", "value")
    return ratios.groupBy("report_date", "measure").agg(
        F.count("value").alias("bank_count"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        ((F.max("value") - F.min("value")) * 100)
        .cast("decimal(20,4)")
        .alias("range_points"),
    )


def approx_ratio_quantiles(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate the quartiles of each reported ratio across banks per quarter, as peer benchmarks.

    Each estimate is an actual reported value, with a rank error of at most 0.1% of the bank count.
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
        fact = build_quarterly_fact_rows(raw, mapping, REPORTED_RATIOS)

    ratios = fact.unpivot(BANK_KEY, REPORTED_RATIOS, "measure", "value")
    ratios = ratios.filter(F.isnotnull("value"))
    quartiles = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
    double_value = F.col("value").cast("double")
    approx_quartiles = ratios.groupBy("report_date", "measure").agg(
        F.percentile_approx(
            double_value, list(quartiles.values()), accuracy=1000
        ).alias("estimates")
    )
    # The estimates are doubles, which are less precise than the ratios, so look up the original decimal values.
    quartile_cols = [
        F.min(F.when(double_value == F.col("estimates")[index], F.col("value"))).alias(
            name
        )
        for index, name in enumerate(quartiles)
    ]
    return (
        ratios.join(F.broadcast(approx_quartiles), ["report_date", "measure"])
        .groupBy("report_date", "measure")
        .agg(F.count("*").alias("bank_count"), *quartile_cols)
    )


def component_mix(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Split loans and deposits into their components and a remainder, per bank and across all banks.

    The all-bank rows have a null ``bank_code``. Shares are not clipped, so an inconsistent report shows as a share
    below 0 or above 1.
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

    peer_totals = fact.groupBy("report_date").agg(
        *[F.sum(amount).alias(amount) for amount in MONTHLY_AMOUNTS]
    )
    loans = F.col("loans_million")
    business = F.col("business_loans_million")
    housing = F.col("owner_occupied_loans_million") + F.col("investment_loans_million")
    loan_components = {
        "housing_share": housing,
        "business_share": business,
        "covered_share": housing + business,
        "other_share": loans - housing - business,
    }
    household = F.col("household_deposits_million")
    return fact.unionByName(peer_totals, allowMissingColumns=True).select(
        *BANK_KEY,
        *[
            F.try_divide(component.cast("double"), loans).alias(name)
            for name, component in loan_components.items()
        ],
        F.try_divide(household.cast("double"), "deposits_million").alias(
            "household_deposit_share"
        ),
    )


def _nearest_cluster(centroids: Sequence[Row]) -> Column:
    """Return the ``peer_group`` whose centroid is nearest to a bank's features, breaking ties by lowest ID."""
    candidates = []
    for centroid in centroids:
        distance = sum(
            (F.col(feature) - centroid[feature]) ** 2 for feature in MIX_FEATURES
        )
        candidates.append(
            F.struct(
                distance.alias("distance"),
                F.lit(centroid.peer_group).alias("peer_group"),
            )
        )
    return F.array_min(F.array(*candidates))["peer_group"]


def bank_peer_clusters(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    month: str = REPORT_MONTH,
    groups: int = 4,
) -> DataFrame:
    """Cluster banks into comparable peer groups by their lending and funding mix in one month.

    Runs deterministic k-means, initialized from a baseline of equal-sized quantile bins by housing share. No
    iteration can increase the within-cluster sum of squares, so the result is never worse than that baseline.
    Only per-cluster aggregates are collected to the driver.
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

    loans = F.col("loans_million")
    deposits = F.col("deposits_million")
    housing = F.col("owner_occupied_loans_million") + F.col("investment_loans_million")
    shares = {
        "housing_share": housing.cast("double") / loans,
        "business_share": F.col("business_loans_million").cast("double") / loans,
        "household_share": F.col("household_deposits_million").cast("double")
        / deposits,
    }
    clipped_shares = [
        F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)).alias(name)
        for name, share in shares.items()
    ]
    banks = fact.filter(F.col("report_date") == parse_period_end(month))
    banks = banks.filter((loans > 0) & (deposits > 0)).select(
        "bank_code", *clipped_shares
    )
    banks = _with_global_row_number(
        banks, [F.asc("housing_share"), F.asc("bank_code")]
    ).persist()

    bank_count = banks.count()
    bin_size, remainder = divmod(bank_count, groups)
    bin_edges = [index * bin_size + min(index, remainder) for index in range(1, groups)]
    cluster_id = sum(
        ((F.col("position") > edge).cast("int") for edge in bin_edges), F.lit(0)
    )

    feature_means = [F.avg(feature).alias(feature) for feature in MIX_FEATURES]
    centroids = (
        banks.groupBy(cluster_id.alias("peer_group")).agg(*feature_means).collect()
    )
    is_first_iteration = True
    while centroids:
        nearest_cluster_id = _nearest_cluster(centroids)
        reassigned_count = F.count_if(nearest_cluster_id != cluster_id).alias("movers")
        centroids = (
            banks.groupBy(nearest_cluster_id.alias("peer_group"))
            .agg(*feature_means, reassigned_count)
            .collect()
        )
        # The initial bins can split banks with identical features, so always reassign at least once.
        if (
            not is_first_iteration
            and sum(centroid.movers for centroid in centroids)
            <= UNSETTLED_SHARE * bank_count
        ):
            break
        cluster_id = nearest_cluster_id
        is_first_iteration = False
    banks.unpersist()
    return banks.select("bank_code", *MIX_FEATURES, cluster_id.alias("peer_group"))


# Changes over time


def period_change(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the monthly and annual change in assets, loans and deposits, per bank and across all banks.

    The all-bank rows have a null ``bank_code``. A change is relative to exactly one or twelve month ends earlier, and
    null if that month is missing. The fact table needs no shuffle if ``cluster_bank_facts`` has bucketed it.
    """
    amounts = {
        metric: f"{metric}_million" for metric in ["assets", "loans", "deposits"]
    }
    if warehouse:
        fact = Mart(spark, warehouse).fact_by_bank("fact_bank_monthly")
    else:
        raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
            f"{data_dir}/raw_bank_monthly.parquet"
        )
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        fact = build_monthly_fact_rows(raw, mapping, list(amounts.values()))

    peer_totals = fact.groupBy("report_date").agg(
        *[F.sum(amount).alias(amount) for amount in amounts.values()]
    )

    # A range frame over month numbers is empty where a month is missing; lag would take an older row instead.
    bank_window = Window.partitionBy("bank_code").orderBy(
        period_number("report_date", MONTH)
    )
    balances = F.struct(*amounts.values())
    prior_balances = {
        "month_before": F.first(balances).over(bank_window.rangeBetween(-1, -1)),
        "year_before": F.first(balances).over(bank_window.rangeBetween(-12, -12)),
    }
    # Apply the window to banks and totals separately, because a union would discard the fact table's bucketing.
    per_bank, totals = (
        rows.select(*BANK_KEY, *amounts.values()).withColumns(prior_balances)
        for rows in (
            fact,
            peer_totals.withColumn("bank_code", F.lit(None).cast("string")),
        )
    )
    combined = per_bank.union(totals)
    metric_structs = [
        F.struct(
            F.lit(metric).alias("metric"),
            F.col(amount).alias("amount_million"),
            F.col(f"month_before.{amount}").alias("month_base"),
            F.col(f"year_before.{amount}").alias("year_base"),
        )
        for metric, amount in amounts.items()
    ]
    change_cols = []
    for period in ["month", "year"]:
        change = F.col("amount_million") - F.col(f"{period}_base")
        change_cols.append(
            change.cast(AMOUNT_TOTAL_TYPE).alias(f"{period}_change_million")
        )
        change_cols.append(
            F.try_divide(change.cast("double") * 100, f"{period}_base").alias(
                f"{period}_change_pct"
            )
        )
    by_metric = combined.select(*BANK_KEY, F.inline(F.array(*metric_structs)))
    return by_metric.select(*BANK_KEY, "metric", "amount_million", *change_cols)


def point_change(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the period-over-period change in ratios, interest rates and inflation, in percentage points.

    The previous period is exactly one month or one quarter earlier. National figures and the all-bank
    loan-to-deposit ratio have a null ``bank_code``.
    """
    amounts = ["loans_million", "deposits_million"]
    if warehouse:
        mart = Mart(spark, warehouse)
        fact = mart.fact_by_bank("fact_bank_monthly")
        ratios = mart.fact_by_bank("fact_bank_quarterly")
        macro = mart.fact("fact_macro_monthly")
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
        raw_cpi = spark.read.schema(RAW_CPI_MONTHLY).parquet(
            f"{data_dir}/raw_cpi_monthly.parquet"
        )
        fact = build_monthly_fact_rows(raw_monthly, mapping, amounts)
        ratios = build_quarterly_fact_rows(raw_quarterly, mapping, REPORTED_RATIOS)
        # The join below keeps only months with bank data, so align rates to their own dates to save a bank data scan.
        rates = type_rates(raw_rates).accepted
        macro = align_macro_monthly(
            rates, rates, type_cpi_monthly(raw_cpi).accepted
        ).accepted

    loan_to_deposit = _exact_ratio(F.col("loans_million"), F.col("deposits_million"))
    per_bank = fact.select(
        *BANK_KEY,
        F.lit("loan_to_deposit").alias("measure"),
        loan_to_deposit.alias("value"),
    )

    fractions = {
        measure: (F.col(f"{measure}_pct") / 100).cast("double")
        for measure in MACRO_MEASURES
    }
    national = (
        fact.groupBy("report_date")
        .agg(*[F.sum(amount).alias(amount) for amount in amounts])
        .join(macro.withColumn("in_macro_fact", F.lit(True)), "report_date", "left")
        .withColumns({"loan_to_deposit": loan_to_deposit, **fractions})
        .unpivot(
            ["report_date", "in_macro_fact"],
            ["loan_to_deposit", *MACRO_MEASURES],
            "measure",
            "value",
        )
        .filter(F.col("in_macro_fact") | (F.col("measure") == "loan_to_deposit"))
        .drop("in_macro_fact")
    )
    ratio_structs = [
        F.struct(
            F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")
        )
        for name in REPORTED_RATIOS
    ]
    series = [
        (per_bank, MONTH),
        (national.withColumn("bank_code", F.lit(None).cast("string")), MONTH),
        (ratios.select(*BANK_KEY, F.inline(F.array(*ratio_structs))), QUARTER),
    ]

    # Apply the window to each series separately, because a union would discard its fact table's bucketing.
    def with_prior_value(rows: DataFrame, grain: int) -> DataFrame:
        series_window = Window.partitionBy("bank_code", "measure").orderBy(
            period_number("report_date", grain)
        )
        prior_value = F.first("value").over(series_window.rangeBetween(-1, -1))
        return rows.select(
            "measure", *BANK_KEY, "value", prior_value.alias("prior_value")
        )

    combined = reduce(DataFrame.union, [with_prior_value(*args) for args in series])
    return combined.withColumn(
        "change_points", (F.col("value") - F.col("prior_value")) * 100
    )


def measure_spread(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Compute the monthly gap between loans and deposits, and the bank bill spread over the cash rate target.

    The gap is in billions and the spread in basis points. The spread is market context, not any bank's cost of funds.
    """
    if warehouse:
        mart = Mart(spark, warehouse)
        fact = mart.fact("fact_bank_monthly")
        macro = mart.fact("fact_macro_monthly")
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
        fact = build_monthly_fact_rows(
            raw, mapping, ["loans_million", "deposits_million"]
        )
        # The join below keeps only months with bank data, so align rates to their own dates to save a bank data scan.
        rates = type_rates(raw_rates).accepted
        macro = align_macro_monthly(
            rates, rates, type_cpi_monthly(raw_cpi).accepted
        ).accepted

    loans = F.sum("loans_million")
    deposits = F.sum("deposits_million")
    totals = fact.groupBy("report_date").agg(
        in_billions(loans).alias("total_loans"),
        in_billions(deposits).alias("total_deposits"),
        in_billions(loans - deposits).alias("loans_less_deposits"),
    )
    basis_points = (F.col("bank_bill_3m_pct") - F.col("cash_rate_target_pct")) * 100
    spreads = macro.select(
        "report_date", basis_points.cast("decimal(20,4)").alias("bill_spread_bp")
    )
    return totals.join(spreads, "report_date", "left")


def loan_rate_sensitivity(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Fit a least-squares regression of monthly loan growth, in per cent, on the cash rate target for each bank.

    A fit requires at least three observations and a non-constant rate. It shows correlation, not causation.
    """
    if warehouse:
        mart = Mart(spark, warehouse)
        fact = mart.fact("fact_bank_monthly")
        macro = mart.fact("fact_macro_monthly")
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
        fact = build_monthly_fact_rows(raw, mapping, ["loans_million"])
        # The join below keeps only months with bank data, so align rates to their own dates to save a bank data scan.
        rates = type_rates(raw_rates).accepted
        month_ends = rates.filter(F.col("report_date") == F.last_day("report_date"))
        macro = align_macro_monthly(
            month_ends, rates, type_cpi_monthly(raw_cpi).accepted
        ).accepted

    cash_rates = macro.select(
        "report_date", F.col("cash_rate_target_pct").cast("double").alias("rate")
    )

    loans = F.col("loans_million")
    prior = F.col("prior_loans")
    lag_window = (
        Window.partitionBy("bank_code")
        .orderBy(period_number("report_date", MONTH))
        .rangeBetween(-1, -1)
    )
    observations = (
        fact.withColumn("prior_loans", F.first(loans).over(lag_window))
        .filter((loans > 0) & (prior > 0))
        .join(F.broadcast(cash_rates), "report_date")
        .withColumn("growth", _exact_ratio(loans - prior, prior) * 100)
    )
    can_fit = (F.count("*") >= 3) & (F.min("rate") < F.max("rate"))
    return observations.groupBy("bank_code").agg(
        F.count("*").alias("observations"),
        F.when(can_fit, F.regr_slope("growth", "rate")).alias("slope"),
        F.when(can_fit, F.regr_intercept("growth", "rate")).alias("intercept"),
        F.when(
            can_fit & (F.min("growth") < F.max("growth")), F.regr_r2("growth", "rate")
        ).alias("r_squared"),
    )
