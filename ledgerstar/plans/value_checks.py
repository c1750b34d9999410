"""Validation of the report measures against expected values from outside the model.

Comparing a model with its own earlier snapshot cannot detect an incorrect formula, because both sides share it. Each
*case* here is a fixed expectation: a measure, a selection of banks and dates, and the expected value.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.conversions import (
    AMOUNT_TYPE,
    cell_text,
    panel_date,
    pushdown_barrier,
    to_number,
)
from ledgerstar.layout import (
    BANK_MAPPING,
    MONTHLY_AMOUNTS,
    MONTHLY_HEADERS,
    QUARTERLY_HEADERS,
    RELEASE,
    REPORTED_RATIOS,
    SOURCE_MANIFEST,
    Release,
)
from ledgerstar.operators.mart import Mart
from ledgerstar.operators.publishing import stored
from ledgerstar.plans.facts import derive_star_schema
from ledgerstar.plans.measures import (
    AMOUNT_MEASURES,
    AMOUNT_TOLERANCE,
    MEASURES,
    RATIO_TOLERANCE,
    evaluate_measures,
)
from ledgerstar.sources.workbooks import (
    Downloads,
    extract_panel_rows,
    read_ranges,
    workbook_files,
)

# Selection filter columns and types, matching the saved selections. A cases table may omit any it does not use.
FILTERS = {
    "bank_codes": "array<string>",
    "calendar_year": "int",
    "year_quarter": "string",
    "year_month": "string",
}


def supplied_value_checks(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cases: str | None = None,
    downloads: Downloads = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Validate the measures against supplied values, defaulting to each bank's values in the published workbooks.

    ``cases`` is the path to a Parquet table of custom cases (see ``check_cases``). Measures are computed from the model
    in ``warehouse``, or from the raw tables if none is given. Expected values are never derived from either.
    """
    model = (
        Mart(spark, warehouse).model()
        if warehouse
        else derive_star_schema(spark, data_dir, release)
    )
    if cases:
        return check_cases(spark.read.parquet(cases), model, release)

    manifest = spark.read.schema(SOURCE_MANIFEST).parquet(
        f"{data_dir}/source_manifest.parquet"
    )
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )
    panels = manifest.filter(F.col("kind").isin("bank_monthly", "bank_quarterly"))
    blocks = stored(read_ranges(workbook_files(spark, data_dir, downloads), panels))
    published_cases = stored(build_published_cases(blocks, mapping))
    return check_cases(
        published_cases.withColumn("bank_codes", F.array("bank_code")), model, release
    ).drop("bank_codes")


def build_published_cases(blocks: DataFrame, mapping: DataFrame) -> DataFrame:
    """Build one case per workbook row, mapped bank and derivable measure, skipping rows without a valid period.

    The expected value is computed from that row alone, independently of the measure implementations. It is null if a
    required cell is blank or invalid, or on division by zero.
    """

    def sum_in_billions(*columns: str) -> Column:
        return sum(map(F.col, columns[1:]), F.col(columns[0])).cast("double") / 1000

    monthly_measures = {
        "total_assets": sum_in_billions("assets"),
        "total_loans": sum_in_billions("loans"),
        "total_deposits": sum_in_billions("deposits"),
        "housing_loans": sum_in_billions("owner_occupied_loans", "investment_loans"),
        "business_loans": sum_in_billions("business_loans"),
        "household_deposits": sum_in_billions("household_deposits"),
        "loan_to_deposit": F.try_divide(
            F.col("loans").cast("double"), F.col("deposits").cast("double")
        ),
    }
    quarterly_measures = {
        "cet1_capital": sum_in_billions("cet1_capital"),
        "risk_weighted_assets": sum_in_billions("rwa"),
    }
    quarterly_measures |= {
        ratio: F.col(ratio).cast("double") for ratio in REPORTED_RATIOS
    }
    monthly_casts = {
        column: to_number(column, AMOUNT_TYPE) for column in MONTHLY_AMOUNTS.values()
    }
    quarterly_casts = {
        column: to_number(column, AMOUNT_TYPE) for column in ("cet1_capital", "rwa")
    }
    quarterly_casts |= {ratio: to_number(ratio) for ratio in REPORTED_RATIOS}
    banks = (
        mapping.select(cell_text("bank_abn").alias("abn"), "bank_code")
        .dropna()
        .distinct()
    )

    def build_panel_cases(
        kind: str,
        headers: Mapping[str, str],
        casts: dict[str, Column],
        measures: dict[str, Column],
    ) -> DataFrame:
        key_columns = {
            "abn": cell_text("abn"),
            "year_month": F.date_format(panel_date("period"), "yyyy-MM"),
        }
        rows = extract_panel_rows(blocks.filter(F.col("kind") == kind), headers)
        typed = rows.select(
            "file_name", "sheet", "row_no", pushdown_barrier(key_columns | casts)
        ).dropna(subset="year_month")
        case_key = ["file_name", "sheet", "row_no", "bank_code", "year_month"]
        wide_cases = typed.join(banks, "abn").select(
            *case_key, *[expr.alias(name) for name, expr in measures.items()]
        )
        return wide_cases.unpivot(case_key, None, "measure", "expected_value")

    return build_panel_cases(
        "bank_monthly", MONTHLY_HEADERS, monthly_casts, monthly_measures
    ).unionByName(
        build_panel_cases(
            "bank_quarterly", QUARTERLY_HEADERS, quarterly_casts, quarterly_measures
        )
    )


def check_cases(
    cases: DataFrame, model: Mapping[str, DataFrame], release: Release = RELEASE
) -> DataFrame:
    """Evaluate each case's ``measure`` for its selection, and add ``actual_value`` and ``status`` columns.

    A case has one of the seventeen ``MEASURES``, an ``expected_value`` in billions or as a fraction, any of the
    ``FILTERS``, and any other identifying columns. It passes if both values are null, or differ by less than 1e-8
    billion (amounts) or 1e-10 (ratios). An incorrect or unparseable value, or an unknown measure, fails only that row.

    Each distinct selection is evaluated once however many cases share it, and only for the requested measures.
    """
    filters = [
        (F.col(name) if name in cases.columns else F.lit(None)).cast(dtype).alias(name)
        for name, dtype in FILTERS.items()
    ]
    selection_id = F.unhex(F.sha2(F.to_json(F.struct(*filters)), 256))
    requested_measures = {
        measure
        for (measure,) in cases.filter(F.col("measure").isin(MEASURES))
        .select("measure")
        .distinct()
        .collect()
    }
    selections = stored(
        cases.select(selection_id.alias("selection_id"), *filters).dropDuplicates(
            ["selection_id"]
        )
    )
    actuals = evaluate_measures(model, selections, requested_measures, release).toDF(
        "_selection", "_measure", "actual_value"
    )

    join_condition = (selection_id == F.col("_selection")) & (
        F.col("measure") == F.col("_measure")
    )
    actual = F.col("actual_value")
    expected = F.col("expected_value")
    tolerance = F.when(
        F.col("measure").isin(AMOUNT_MEASURES), AMOUNT_TOLERANCE
    ).otherwise(RATIO_TOLERANCE)
    values_match = (actual.isNull() & expected.isNull()) | (
        F.abs(actual - expected.try_cast("double")) < tolerance
    )
    return (
        cases.drop("actual_value", "status")
        .join(actuals, join_condition, "left")
        .drop("_selection", "_measure")
        .withColumn(
            "status",
            F.when(F.col("measure").isin(MEASURES) & values_match, "PASS").otherwise(
                "FAIL"
            ),
        )
    )
