"""Build a separate star schema for category prices, and rank categories by their published price change.

Category prices start decades before the bank data, so they have their own date dimension. A series is always keyed by
id rather than by name. Categories overlap, so values are never summed across them.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.functions.conversions import period_end, period_number
from ledgerstar.layout import QUARTER, RAW_CPI_DETAIL
from ledgerstar.operators.checks import build_check_report, require_pass
from ledgerstar.operators.publishing import (
    REJECTION,
    is_published,
    publish_table,
    read_table,
    create_scratch_folder,
)
from ledgerstar.operators.sieves import KeySieve
from ledgerstar.plans.series_audits import HEADLINE_CATEGORY
from ledgerstar.plans.staging import series_catalog, stage_cpi_detail, parse_cpi_detail

PRICE_KEY = ["workbook", "series_id", "report_date"]
SERIES_KEY = ["workbook", "source_sheet", "series_id"]


def _filter_unique_observations(staged: DataFrame) -> DataFrame:
    """Return the staged quarter-end observations that are unique by series and date.

    The job cannot tell which duplicate is correct, so all rows with a duplicate key are dropped, even if identical.
    """
    return (
        staged.filter(F.col("report_date") == period_end("report_date", QUARTER))
        .groupBy(*PRICE_KEY)
        .agg(
            F.count("*").alias("cells"),
            *[
                F.max(column).alias(column)
                for column in ["source_sheet", "metric_value"]
            ],
        )
        .filter(F.col("cells") == 1)
        .drop("cells")
    )


def _split_duplicate_candidates(observations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split quarter-end observations into possible duplicates by series and date, and rows known to be unique.

    Each row sets its quarter's bit in the bitmap of a 64-quarter bucket (``run``), so a bucket has duplicates if and
    only if it has more rows than set bits. This shuffles one row per bucket instead of one per observation.
    """
    quarter_no = period_number("report_date", QUARTER)
    key = ["workbook", "series_id", "run"]
    bucketed = observations.withColumn("run", F.shiftright(quarter_no, 6))
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), quarter_no.bitwiseAND(63).cast("int")
    )
    buckets = bucketed.groupBy(*key).agg(
        (F.count("*") > F.bit_count(F.bit_or(bit))).alias("has_repeats")
    )
    candidates, unique = KeySieve(buckets.filter("has_repeats").select(*key)).split(
        bucketed
    )
    return candidates.drop("run"), unique.drop("run")


def price_detail_mart(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Build the quarterly category price fact and its series and date dimensions, and return the fact joined to both.

    Every staged observation, including those with null values, is either loaded or quarantined as UNDATED,
    NOT_QUARTER_END or REPEATED_KEY. The job fails unless every fact row matches exactly one row in each dimension.
    A rerun on the same ``warehouse`` skips completed tables.
    """
    warehouse = warehouse or create_scratch_folder(spark)
    date_col = F.col("report_date")
    staging_path = f"{warehouse}/staging/stage_cpi_detail"
    fact_path = f"{warehouse}/mart/fact_price_detail"
    series_path = f"{warehouse}/core/dim_price_series"
    calendar_path = f"{warehouse}/core/dim_price_quarter"

    if not is_published(spark, staging_path):
        stage_cpi_detail(spark, data_dir, warehouse)
    if not is_published(spark, series_path):
        catalog = series_catalog(spark, data_dir).withColumnRenamed(
            "sheet", "source_sheet"
        )
        publish_table(catalog, series_path, key=SERIES_KEY)

    if not is_published(spark, fact_path):
        staged = read_table(spark, staging_path).drop(REJECTION)
        is_qtr_end = date_col == period_end(date_col, QUARTER)
        misdated = staged.filter(date_col.isNull() | ~is_qtr_end)
        misdated = misdated.withColumn(
            "reason", F.when(date_col.isNull(), "UNDATED").otherwise("NOT_QUARTER_END")
        )
        candidates, unique = _split_duplicate_candidates(staged.filter(is_qtr_end))
        verified = _filter_unique_observations(candidates)
        duplicates = candidates.join(verified, PRICE_KEY, "left_anti").withColumn(
            "reason", F.lit("REPEATED_KEY")
        )
        publish_table(
            verified.unionByName(unique.select(*verified.columns)),
            fact_path,
            key=PRICE_KEY,
            checks={"quarter_end": is_qtr_end},
            rejected=duplicates.unionByName(misdated),
        )
    fact = read_table(spark, fact_path)

    if not is_published(spark, calendar_path):
        starts = F.sequence(
            F.trunc(F.min(date_col), "quarter"),
            F.max(date_col),
            F.make_ym_interval(months=F.lit(QUARTER)),
        )
        year = F.year("first_day")
        quarter = F.quarter("first_day")
        quarters = (
            fact.agg(starts.alias("first_days"))
            .select(F.explode("first_days").alias("first_day"))
            .select(
                period_end("first_day", QUARTER).alias("report_date"),
                year.alias("calendar_year"),
                quarter.alias("quarter_number"),
                F.format_string("%d Q%d", year, quarter).alias("year_quarter"),
            )
        )
        publish_table(quarters, calendar_path, key=["report_date"])

    # Broadcast only the calendar: valid dates span under 33,000 quarters, but the series dimension grows with the data.
    series = read_table(spark, series_path)
    with_calendar = fact.join(
        F.broadcast(read_table(spark, calendar_path)), "report_date", "left"
    )
    if not is_published(spark, f"{warehouse}/reports/price_links"):
        # All rows of a series match the same dimension rows, so aggregate the counts before the join.
        per_series = with_calendar.groupBy(*SERIES_KEY).agg(
            F.count("*").alias("rows"),
            F.count_if(F.isnull("year_quarter")).alias("undated_rows"),
        )
        row_count, zero = F.col("rows"), F.lit(0)
        counts = per_series.join(series, SERIES_KEY, "left").agg(
            F.abs(F.coalesce(F.sum(row_count), zero) - fact.count()).alias(
                "row_count_difference"
            ),
            F.coalesce(F.sum(F.when(F.isnull("column_no"), row_count)), zero).alias(
                "unmatched_series_rows"
            ),
            F.coalesce(F.sum("undated_rows"), zero).alias("unmatched_date_rows"),
        )
        publish_table(build_check_report(counts), f"{warehouse}/reports/price_links")
    require_pass(read_table(spark, f"{warehouse}/reports/price_links"))
    attributes = [
        "year_quarter",
        "source_sheet",
        "category_name",
        "place",
        "metric",
        "unit",
    ]
    return with_calendar.join(series, SERIES_KEY, "left").select(
        *PRICE_KEY, *attributes, "metric_value"
    )


def category_inflation_ranking(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Rank categories by published price change within each place and quarter, and compare them with the headline.

    Ties share a rank. The headline is the leftmost all-items change on the workbook's first data sheet; if it is
    missing, the gap is null. Reads the price mart if it exists in ``warehouse``, and otherwise the raw sheets.
    """
    if warehouse and is_published(spark, f"{warehouse}/mart/fact_price_detail"):
        fact = read_table(spark, f"{warehouse}/mart/fact_price_detail")
        series = read_table(spark, f"{warehouse}/core/dim_price_series")
    else:
        detail = spark.read.schema(RAW_CPI_DETAIL).parquet(
            f"{data_dir}/raw_cpi_detail.parquet"
        )
        fact = _filter_unique_observations(parse_cpi_detail(detail).accepted)
        series = series_catalog(spark, data_dir).withColumnRenamed(
            "sheet", "source_sheet"
        )

    is_all_items = F.col("category_name").eqNullSafe(HEADLINE_CATEGORY)
    headline_candidate = F.when(
        is_all_items & (F.col("source_sheet") == "Data1"), F.col("column_no")
    )
    qoq_series = series.filter(F.col("metric") == "cpi_qoq_pct").select(
        *SERIES_KEY,
        "category_name",
        (
            headline_candidate
            == F.min(headline_candidate).over(Window.partitionBy("workbook"))
        ).alias("is_headline"),
    )

    # A window partition has one row per series in a workbook, so its size is bounded by sheet width, not length.
    quarter_window = Window.partitionBy("workbook", "report_date")
    change = F.col("metric_value")
    return (
        fact.filter(change.isNotNull())
        .join(qoq_series, SERIES_KEY)
        .withColumn(
            "headline_qoq_pct",
            F.max(F.when(F.col("is_headline"), change)).over(quarter_window),
        )
        .filter(~is_all_items)
        .select(
            *PRICE_KEY,
            "category_name",
            change.alias("qoq_pct"),
            F.rank().over(quarter_window.orderBy(change.desc())).alias("change_rank"),
            F.count("*").over(quarter_window).alias("series_count"),
            "headline_qoq_pct",
            (change - F.col("headline_qoq_pct")).alias("gap_points"),
        )
    )
