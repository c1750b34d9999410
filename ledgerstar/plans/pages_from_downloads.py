"""End-to-end pipeline from the pinned downloads to the datasets for all four report pages."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.layout import RELEASE, REPORT_SERIES_IDS, Release
from ledgerstar.operators.mart import Mart
from ledgerstar.operators.publishing import (
    publish_table,
    read_table,
    create_scratch_folder,
)
from ledgerstar.plans import reports
from ledgerstar.plans.facts import MACRO_FACTS
from ledgerstar.plans.staging import NATIONAL_SHEETS
from ledgerstar.plans.warehouse import build_unfinished
from ledgerstar.sources.workbooks import (
    Downloads,
    load_pinned_downloads,
    extract_named_series_rows,
)


def downloads_to_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    downloads: Downloads = None,
    series: Mapping[str, Mapping[str, str]] = REPORT_SERIES_IDS,
    month: str | None = None,
    quarter: str | None = None,
    banks: Sequence[str] | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Build the star schema from the pinned downloads, and return all four report pages and the quarterly macro fact.

    ``series`` maps each sheet kind and raw column to the series id used for the national rates and prices. Every sheet
    containing one of these ids is loaded, so if a series appears in two sheets, its duplicate dates are rejected.
    ``month`` and ``quarter`` default to the latest periods in the bank facts.

    Rejected files are listed in ``reports/refused_entries`` and missing series in ``reports/absent_series``. Rejected
    rows and macro dates are quarantined. A rerun on the same ``warehouse`` skips completed tables, so it does not
    reread source files or pick up changes to ``series``.
    """
    warehouse = warehouse or create_scratch_folder(spark)
    blocks = load_pinned_downloads(spark, data_dir, warehouse, downloads, release)
    ids = {
        kind: {**default_ids, **series.get(kind, {})}
        for kind, default_ids in REPORT_SERIES_IDS.items()
    }

    def publish_missing_series() -> None:
        expected = [
            (kind, column, series_id)
            for kind, columns in ids.items()
            for column, series_id in columns.items()
        ]
        expected = spark.createDataFrame(
            expected, "kind string, column_name string, series_id string"
        )
        loaded = (
            read_table(spark, f"{warehouse}/raw/pinned_series_cells")
            .select("kind", "series_id")
            .distinct()
        )
        missing = expected.join(loaded, ["kind", "series_id"], "left_anti").withColumn(
            "reason", F.lit("NO_SERIES")
        )
        publish_table(missing, f"{warehouse}/reports/absent_series")

    def stage_sheet(kind: str) -> None:
        raw_path = f"{warehouse}/raw/pinned_{kind}"
        publish_raw = partial(
            publish_table, extract_named_series_rows(blocks, kind, ids[kind]), raw_path
        )
        build_unfinished(spark, f"{warehouse}/raw", {f"pinned_{kind}": publish_raw})
        accepted, rejected, _ = NATIONAL_SHEETS[kind][1](read_table(spark, raw_path))
        publish_table(accepted, f"{warehouse}/staging/stage_{kind}", rejected=rejected)

    builders = {f"staging/stage_{kind}": partial(stage_sheet, kind) for kind in ids}
    build_unfinished(
        spark, warehouse, builders | {"reports/absent_series": publish_missing_series}
    )
    builders = {
        macro.name: partial(macro.build, spark, data_dir, warehouse)
        for macro in MACRO_FACTS
    }
    build_unfinished(spark, f"{warehouse}/mart", builders)

    mart = Mart(spark, warehouse)
    common_args = (spark, data_dir, warehouse)
    if not month:
        latest_date = _get_latest_date(mart.fact("fact_bank_monthly"), release)
        month = f"{latest_date:%Y-%m}" if latest_date else reports.REPORT_MONTH
    if not quarter:
        latest_date = _get_latest_date(mart.fact("fact_bank_quarterly"), release)
        quarter = (
            f"{latest_date.year} Q{latest_date.month // 3}"
            if latest_date
            else reports.REPORT_QUARTER
        )
    macro_quarterly = mart.fact("fact_macro_quarterly").unpivot(
        "report_date", None, "measure", "value"
    )
    pages = {
        "overview_report": reports.overview_report(*common_args, month, banks, release),
        "lending_report": reports.lending_report(*common_args, month, banks, release),
        "macro_report": reports.macro_report(*common_args, month, release),
        "capital_report": reports.capital_report(*common_args, quarter, banks, release),
        "fact_macro_quarterly": macro_quarterly.withColumns(
            {"view_name": F.lit("fact"), "value": F.col("value").cast("double")}
        ),
    }
    named_pages = [
        page.withColumn("report_name", F.lit(name)) for name, page in pages.items()
    ]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), named_pages
    )
    return combined.select("report_name", *reports.PAGE_COLUMNS)


def _get_latest_date(fact: DataFrame, release: Release) -> date | None:
    date_col = F.col("report_date")
    return (
        fact.filter(date_col.between(release.calendar_start, release.calendar_end))
        .agg(F.max(date_col))
        .first()[0]
    )
