"""Warehouse orchestration: resumable rebuilds, acceptance checks, the serving export, and incremental loads.

A warehouse is a directory with the layers ``raw``, ``staging``, ``core``, ``mart``, ``reports`` and ``serving``.
Published tables are immutable. Incremental loads write revisions of staging, the facts and their histories through a
``Mart``, which every job also reads through. A rejected or interrupted load therefore leaves the previous state
readable, and a committed load is visible to all readers.
"""

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial, reduce
from operator import or_

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.conversions import AMOUNT_TOTAL_TYPE, RATIO_TYPE, period_end
from ledgerstar.layout import (
    BANK_KEY,
    BANK_MAPPING,
    FACT_COLUMNS,
    LOAD_ORDER,
    LOAD_STAMPS,
    MODEL_KEYS,
    MONTHLY_AMOUNTS,
    MONTHLY_FACT_COLUMNS,
    RAW_BANK_MONTHLY,
    RELEASE,
    SNAPSHOT_CUTOFF,
    Release,
)
from ledgerstar.operators import history
from ledgerstar.operators.checks import compare_rows
from ledgerstar.operators.mart import FIRST_BUILD, Mart
from ledgerstar.operators.publishing import (
    is_published,
    next_batch_id,
    publish_table,
    read_table,
    create_scratch_folder,
    stored,
    temporary_folder,
)
from ledgerstar.operators.sieves import KeySieve, build_changed_key_filter
from ledgerstar.plans import fact_checks, facts, staging, staging_checks
from ledgerstar.plans.facts import (
    BANK_FACTS,
    MACRO_FACTS,
    MONTHLY_FACT,
    BankFact,
    MacroFact,
)

# Maximum number of incoming keys that a merge will broadcast (a few dozen megabytes).
MOST_BROADCAST_KEYS = 500_000

STAGING_JOBS = [
    staging.stage_bank_monthly,
    staging.stage_bank_quarterly,
    staging.stage_rates,
    staging.stage_cpi_monthly,
    staging.stage_cpi_quarterly,
    staging.stage_cpi_detail,
]
# Acceptance reports and the key columns that identify a check in each. The first three do not depend on fact tables.
ACCEPTANCE_KEYS = {
    "grain_audit": ["input_name"],
    "trial_join_monthly": ["check_name"],
    "trial_join_quarterly": ["check_name"],
    "calendar_audit": ["check_name"],
    "date_key_coverage": ["scope_name"],
    "check_fact_bank_monthly": ["check_name"],
    "check_fact_bank_quarterly": ["check_name"],
    "check_macro_facts": ["table_name", "check_name"],
    "reconcile_stage_to_fact": ["table_name"],
    "relationship_audit": ["parent_name", "fact_name"],
    "star_join_audit": ["scope_name"],
    "model_inventory": ["table_name"],
}


# Full rebuild, acceptance and export


def run_concurrently(
    spark: SparkSession, steps: Sequence[Callable[[], object]]
) -> None:
    """Run independent steps concurrently and wait for all of them. Most are too small to saturate a cluster alone."""
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(lambda step: step()), step)
            for step in steps
        ]
    for future in futures:
        future.result()


def build_unfinished(
    spark: SparkSession, folder: str, builders: Mapping[str, Callable[[], object]]
) -> None:
    """Concurrently build the tables that are not yet published in ``folder``."""
    run_concurrently(
        spark,
        [
            build
            for table, build in builders.items()
            if not is_published(spark, f"{folder}/{table}")
        ],
    )


def build_dimensions(
    spark: SparkSession, mapping: DataFrame, warehouse: str, release: Release
) -> None:
    """Publish the bank dimension (the mapping as is) and the date dimension, skipping any that already exist."""
    calendar_df = facts.build_calendar(spark, release)
    if not is_published(spark, f"{warehouse}/core/dim_bank"):
        publish_table(mapping, f"{warehouse}/core/dim_bank")
    if not is_published(spark, f"{warehouse}/core/dim_date"):
        publish_table(
            calendar_df,
            f"{warehouse}/core/dim_date",
            key=["calendar_date"],
            required=calendar_df.columns,
        )


def _build_staging(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    jobs: Sequence[Callable] = STAGING_JOBS,
) -> None:
    builders = {job.__name__: partial(job, spark, data_dir, warehouse) for job in jobs}
    build_unfinished(spark, f"{warehouse}/staging", builders)


def _build_star_schema(
    spark: SparkSession, data_dir: str, warehouse: str, release: Release
) -> None:
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )
    build_dimensions(spark, mapping, warehouse, release)
    bank_jobs = [facts.fact_bank_monthly, facts.fact_bank_quarterly]
    macro_jobs = [facts.fact_macro_monthly, facts.fact_macro_quarterly]
    for jobs in (bank_jobs, macro_jobs):
        builders = {
            job.__name__: partial(job, spark, data_dir, warehouse) for job in jobs
        }
        build_unfinished(spark, f"{warehouse}/mart", builders)


def _write_check_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    release: Release,
    names: list[str],
    folder: str,
) -> None:
    """Validate the tables in ``warehouse`` and write the named reports to ``folder``, skipping existing reports."""
    job_args = (spark, data_dir, warehouse)
    report_builders = {
        "grain_audit": partial(staging_checks.grain_audit, *job_args, release),
        "trial_join_monthly": partial(
            staging_checks.trial_join_monthly, *job_args, release
        ),
        "trial_join_quarterly": partial(staging_checks.trial_join_quarterly, *job_args),
        "calendar_audit": lambda: facts.validate_calendar(
            read_table(spark, f"{warehouse}/core/dim_date"), release
        ),
        "date_key_coverage": partial(
            staging_checks.date_key_coverage, *job_args, release
        ),
        "check_fact_bank_monthly": partial(
            fact_checks.check_fact_bank_monthly, *job_args, release
        ),
        "check_fact_bank_quarterly": partial(
            fact_checks.check_fact_bank_quarterly, *job_args, release
        ),
        "check_macro_facts": partial(fact_checks.check_macro_facts, *job_args, release),
        "reconcile_stage_to_fact": partial(
            fact_checks.reconcile_stage_to_fact, *job_args
        ),
        "relationship_audit": partial(fact_checks.relationship_audit, *job_args),
        "star_join_audit": partial(fact_checks.star_join_audit, *job_args),
        "model_inventory": partial(fact_checks.model_inventory, *job_args),
    }

    def publish_report(name: str) -> None:
        publish_table(report_builders[name](), f"{folder}/{name}")

    build_unfinished(
        spark, folder, {name: partial(publish_report, name) for name in names}
    )


def rebuild_analysis_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Rebuild staging, the star schema and its history from the raw tables, and return the model inventory.

    Each step reads the persisted output of earlier steps. The grain and trial-join reports are written before the facts
    are built, and the other acceptance reports afterwards. Failed checks are reported but do not stop the run.
    Rerunning on the same ``warehouse`` skips completed tables and builds the rest.
    """
    warehouse, report_names = warehouse or create_scratch_folder(spark), list(
        ACCEPTANCE_KEYS
    )
    _build_staging(spark, data_dir, warehouse)
    _write_check_reports(
        spark, data_dir, warehouse, release, report_names[:3], f"{warehouse}/reports"
    )
    _build_star_schema(spark, data_dir, warehouse, release)
    run_concurrently(
        spark,
        [
            partial(history.store_history, Mart(spark, warehouse), fact.name)
            for fact in BANK_FACTS
        ],
    )
    _write_check_reports(
        spark, data_dir, warehouse, release, report_names[3:], f"{warehouse}/reports"
    )
    return read_table(spark, f"{warehouse}/reports/model_inventory")


def model_acceptance_run(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Run all acceptance checks on the stored model and return each result with the overall verdict.

    Missing tables are built first; existing ones are never modified or repaired. A failed check does not stop the rest.
    Each run writes its twelve full reports and the verdict to a new directory under ``reports/acceptance``.
    """
    warehouse = warehouse or create_scratch_folder(spark)
    runs_dir = f"{warehouse}/reports/acceptance"
    folder = f"{runs_dir}/batch={next_batch_id(spark, runs_dir)}"

    def check_grain() -> None:
        _build_staging(spark, data_dir, warehouse, [staging.stage_cpi_detail])
        _write_check_reports(
            spark, data_dir, warehouse, release, ["grain_audit"], folder
        )

    def check_model() -> None:
        _build_star_schema(spark, data_dir, warehouse, release)
        names = [name for name in ACCEPTANCE_KEYS if name != "grain_audit"]
        _write_check_reports(spark, data_dir, warehouse, release, names, folder)

    # CPI detail is the largest table and only the grain audit reads it, so stage it without blocking the other checks.
    _build_staging(
        spark,
        data_dir,
        warehouse,
        [job for job in STAGING_JOBS if job is not staging.stage_cpi_detail],
    )
    run_concurrently(spark, [check_grain, check_model])

    summaries = []
    for name, key_columns in ACCEPTANCE_KEYS.items():
        report = read_table(spark, f"{folder}/{name}")
        actual_count = (
            F.col("actual_count") if "actual_count" in report.columns else F.lit(None)
        )
        summary = report.select(
            # Report the inventory under the name of the job that returns it.
            F.lit(
                "rebuild_analysis_model" if name == "model_inventory" else name
            ).alias("report_name"),
            F.concat_ws("/", *key_columns).alias("check_key"),
            actual_count.cast("bigint").alias("actual_count"),
            "status",
        )
        summaries.append(summary)
    checks = reduce(DataFrame.unionByName, summaries)
    is_accepted = checks.filter(F.col("status") == "FAIL").isEmpty()
    return publish_table(
        checks.withColumn("model_accepted", F.lit(is_accepted)).coalesce(1),
        f"{folder}/verdict",
    )


def serving_export(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Export the six model tables with reporting types and verify that row and null counts are preserved.

    Ratios, rates and indexes are cast to double; amounts stay exact. The model is read from ``warehouse`` if given,
    otherwise derived from the raw tables. Returns one row per exported column.
    """
    if warehouse:
        model = Mart(spark, warehouse).model()
    else:
        model = facts.derive_star_schema(spark, data_dir, release)
        warehouse = create_scratch_folder(spark)

    profiles = []
    for name, table in model.items():
        double_casts = {
            column: F.col(column).cast("double")
            for column, dtype in table.dtypes
            if dtype == RATIO_TYPE
        }
        exported = publish_table(
            table.withColumns(double_casts), f"{warehouse}/serving/{name}"
        )

        is_export = F.col("is_export")
        combined = exported.withColumn("is_export", F.lit(True)).union(
            table.withColumn("is_export", F.lit(False))
        )
        column_stats = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(dtype).alias("data_type"),
                F.count_if(F.isnull(column) & is_export).alias("null_count"),
                F.count_if(F.isnull(column) & ~is_export).alias("model_nulls"),
            )
            for column, dtype in exported.dtypes
        ]
        profile = combined.agg(
            F.lit(name).alias("table_name"),
            F.count_if(is_export).alias("row_count"),
            F.count_if(~is_export).alias("model_rows"),
            F.array(*column_stats).alias("columns"),
        )
        profiles.append(profile)

    counts_match = (F.col("row_count") == F.col("model_rows")) & (
        F.col("null_count") == F.col("model_nulls")
    )
    return (
        reduce(DataFrame.unionByName, profiles)
        .select("*", F.inline("columns"))
        .withColumn("status", F.when(counts_match, "PASS").otherwise("FAIL"))
        .select(
            "table_name",
            "column_name",
            "data_type",
            "row_count",
            "null_count",
            "status",
        )
    )


# Incremental fact loads


def _read_or_init_fact(mart: Mart, fact: BankFact, staged: DataFrame) -> DataFrame:
    """Return a bank fact's current rows with lineage columns, creating empty fact and staging tables on first use."""
    columns = [*fact.columns, *LOAD_STAMPS]
    path = f"{mart.warehouse}/mart/{fact.name}"
    if not is_published(mart.spark, path):
        if not mart.has_staging(fact.staging):
            publish_table(staged.limit(0), f"{mart.warehouse}/staging/{fact.staging}")
        publish_table(staged.select(*columns).limit(0), path)
    return mart.fact(fact.name, with_lineage=True).select(*columns)


def _stage_new_rows(mart: Mart, fact: BankFact, staged: DataFrame, folder: str) -> None:
    """Append only the rows that are not already in staging, so that rerunning a load is idempotent.

    Reads only the identifying columns within the incoming row ID range; Parquet statistics let other files be skipped.
    If the fact was built without a staging table, this is a no-op until a job stages all its raw rows.
    """
    min_id, max_id = staged.agg(F.min("row_id"), F.max("row_id")).first()
    if min_id is not None and mart.has_staging(fact.staging):
        row_key = F.struct(*LOAD_STAMPS, "bank_code")
        existing = (
            mart.staged(fact.staging)
            .filter(F.col("row_id").between(min_id, max_id))
            .select(row_key.alias("held"))
        )
        keys_match = row_key == F.col("held")
        new_rows = (
            staged
            if existing.isEmpty()
            else stored(staged.join(existing, keys_match, "left_anti"), folder)
        )
        if not new_rows.isEmpty():
            mart.stage(fact.staging, new_rows)


def _upsert(
    mart: Mart, fact: BankFact, incoming: DataFrame, rejected: DataFrame, folder: str
) -> None:
    """Upsert ``incoming`` into a bank fact, rewriting the dates that have a new key or a more recently loaded row.

    ``incoming`` must be materialized and unique by key. Only its dates are read and only changed dates are written, so
    the cost is independent of the rest of the fact and the number of earlier loads. Loads are idempotent and can be
    applied in any order.
    """
    # Safe to collect: there is one count per period end, and fewer than 100,000 valid period ends.
    keys_per_date = dict(incoming.groupBy("report_date").count().collect())
    current = _read_or_init_fact(mart, fact, incoming).filter(
        F.col("report_date").isin(list(keys_per_date))
    )

    # A delivery is usually small relative to the dates it affects, so copy their other rows without a shuffle.
    candidates, unaffected = KeySieve(incoming.select(*BANK_KEY), folder).split(current)
    version = F.struct(*LOAD_ORDER)
    can_broadcast = sum(keys_per_date.values()) <= MOST_BROADCAST_KEYS
    versions = incoming.select(*BANK_KEY, version.alias("delivered_load")).hint(
        "broadcast" if can_broadcast else "merge"
    )
    is_up_to_date = version >= F.col("delivered_load")
    is_unmatched = F.isnull("delivered_load")
    retained = stored(
        candidates.join(versions, BANK_KEY, "left").filter(
            is_unmatched | is_up_to_date
        ),
        folder,
    )
    changes = incoming.join(retained.filter(~is_unmatched), BANK_KEY, "left_anti")
    changed_dates = [
        report_date
        for (report_date,) in changes.select("report_date").distinct().collect()
    ]

    is_revised = F.col("report_date").isin(changed_dates)
    merged = retained.filter(is_revised).drop("delivered_load").unionByName(changes)
    mart.revise(
        fact.name,
        changed_dates,
        merged.hint("rebalance", "report_date").unionByName(
            unaffected.filter(is_revised)
        ),
        required=fact.required,
        checks={
            "period_end": F.col("report_date") == period_end("report_date", fact.grain)
        },
        rejected=rejected,
    )


def _merge_staged(
    mart: Mart,
    fact: BankFact,
    staged: DataFrame,
    upstream_rejects: DataFrame,
    folder: str,
) -> None:
    """Merge materialized staged rows into staging, the fact and its history, all in the pending revision of ``mart``."""
    _read_or_init_fact(mart, fact, staged)
    columns = [*fact.columns, *LOAD_STAMPS]
    valid, invalid = facts.validate_fact_rows(
        staged.select(*columns, "copies"), fact.required, fact.grain
    )
    rejected = invalid.unionByName(upstream_rejects, allowMissingColumns=True)

    def merge_fact() -> None:
        possible_duplicates, unique = facts.build_duplicate_key_filter(
            valid, folder
        ).split(valid)
        latest = stored(
            facts.get_latest_records(possible_duplicates, columns), folder
        ).unionByName(unique.select(*columns))
        _upsert(mart, fact, latest, rejected, folder)

    steps = [
        lambda: _stage_new_rows(mart, fact, staged, folder),
        merge_fact,
        lambda: history.extend_history(mart, fact.name, valid, folder),
    ]
    run_concurrently(mart.spark, steps)


def merge_bank_rows(
    mart: Mart, fact: BankFact, raw: DataFrame, mapping: DataFrame
) -> None:
    """Stage raw panel rows, merge them into a bank fact and extend its history. Call ``mart.adopt`` to commit.

    Rows that fail parsing or fact validation are written to the revision's quarantine.
    """
    with temporary_folder(mart.spark) as folder:
        _merge_staged(
            mart,
            fact,
            *facts.stage_for_fact(fact, raw, mapping, f"{folder}/staged"),
            folder,
        )


def checked_fact_append(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Validate each monthly delivery, append it atomically to the monthly fact, and return a verdict per delivery.

    A delivery is rejected if it has unparseable text, a null, a non-month-end date, or a key that duplicates an earlier
    row, even one from a rejected delivery. Deliveries are validated together and the accepted ones are committed at
    once. Reloading a delivery appends only its new rows. If it modifies or omits a previously loaded row, that row
    counts as a duplicate key and the existing fact rows are retained.
    """
    raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
        f"{data_dir}/raw_bank_monthly.parquet"
    )
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )
    scratch_dir = create_scratch_folder(spark)
    mart = Mart(spark, warehouse or scratch_dir)

    staged, malformed = facts.stage_for_fact(
        MONTHLY_FACT, raw, mapping, f"{scratch_dir}/staged"
    )
    current = _read_or_init_fact(mart, MONTHLY_FACT, staged)

    # Attribute each key to one source file: an existing fact row takes precedence, then the earliest loaded row.
    has_key = F.isnotnull("bank_code") & F.isnotnull("report_date")
    keys = current.select(*BANK_KEY, *LOAD_STAMPS, F.lit(0).alias("rank")).union(
        staged.filter(has_key).select(*BANK_KEY, *LOAD_STAMPS, F.lit(1))
    )
    key_sources = keys.groupBy(*BANK_KEY).agg(
        F.min_by("source_file", F.struct("rank", *LOAD_ORDER)).alias("source_file")
    )
    compare_columns = ["source_file", *MONTHLY_FACT_COLUMNS]
    redelivered, _ = KeySieve(current.select(*BANK_KEY), scratch_dir).split(staged)
    changed_or_missing = current.join(
        redelivered.select(*compare_columns).distinct(), compare_columns, "left_anti"
    )

    # Union all per-delivery metrics and aggregate once, so deliveries with no staged rows are still reported.
    copies = F.col("copies")
    metrics = [
        raw.select("source_file", F.lit(1).alias("raw_row")),
        changed_or_missing.select("source_file", F.lit(1).alias("altered_row")),
        malformed.select("source_file", copies.alias("unreadable_rows")),
        staged.select(
            "source_file",
            copies.alias("staged_rows"),
            F.when(reduce(or_, map(F.isnull, MONTHLY_FACT_COLUMNS)), copies).alias(
                "null_rows"
            ),
            F.when(F.col("report_date") != F.last_day("report_date"), copies).alias(
                "non_month_end_rows"
            ),
            F.when(has_key, copies).alias("keyed_rows"),
        ),
        key_sources.select("source_file", F.lit(1).alias("owned_key")),
    ]
    count_columns = [
        "staged_rows",
        "unreadable_rows",
        "null_rows",
        "non_month_end_rows",
    ]
    duplicate_count = F.greatest(F.sum("keyed_rows") - F.count("owned_key"), F.lit(0))
    max_error_count = F.greatest(
        "unreadable_rows", "null_rows", "non_month_end_rows", "repeated_key_rows"
    )
    verdicts = (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), metrics)
        .groupBy("source_file")
        .agg(
            *[F.sum(column).alias(column) for column in count_columns],
            (duplicate_count + F.count("altered_row")).alias("repeated_key_rows"),
            F.count("raw_row").alias("raw_rows"),
        )
        .filter(F.col("raw_rows") > 0)
        .drop("raw_rows")
        .fillna(0)
        .withColumn(
            "verdict", F.when(max_error_count == 0, "ACCEPTED").otherwise("REFUSED")
        )
    )
    verdicts = publish_table(verdicts, f"{scratch_dir}/verdicts")

    is_accepted = F.col("verdict") == "ACCEPTED"
    accepted_rows = staged.join(
        verdicts.filter(is_accepted), "source_file", "left_semi"
    )
    new_rows = stored(accepted_rows.join(current, BANK_KEY, "left_anti"), scratch_dir)
    rejected = verdicts.filter(~is_accepted).withColumnRenamed("verdict", "reason")
    _merge_staged(mart, MONTHLY_FACT, new_rows, rejected, scratch_dir)
    mart.adopt()

    row_counts = (
        mart.fact(MONTHLY_FACT.name, with_lineage=True)
        .groupBy("source_file")
        .agg(F.count("*").alias("stored_rows"))
    )
    return verdicts.join(row_counts, "source_file", "left").fillna({"stored_rows": 0})


def _loaded_between(since: datetime | None, until: datetime | None) -> Column:
    loaded_at = F.col("loaded_at")
    unbounded = F.lit(True)
    return (loaded_at >= since if since else unbounded) & (
        loaded_at < until if until else unbounded
    )


def build_snapshot(
    fact: BankFact,
    raw: DataFrame,
    mapping: DataFrame,
    warehouse: str,
    cutoff: datetime | None,
) -> None:
    """Stage the rows loaded before ``cutoff`` and build a bank fact from them, unless the fact already exists."""
    mart = Mart(raw.sparkSession, warehouse)
    path = f"{warehouse}/mart/{fact.name}"
    is_before_cutoff = _loaded_between(None, cutoff)
    if not is_published(mart.spark, path):
        if not mart.has_staging(fact.staging):
            facts.stage_for_fact(
                fact,
                raw.filter(is_before_cutoff),
                mapping,
                f"{warehouse}/staging/{fact.staging}",
            )
        facts.load_bank_fact(
            fact, mart.staged(fact.staging).filter(is_before_cutoff), path
        )
        history.store_history(mart, fact.name)


def build_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    cutoff: datetime | None,
    release: Release,
) -> None:
    """Build any missing staging and star schema tables, using the panel rows loaded before ``cutoff``."""
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )
    sheet_jobs = [
        staging.stage_rates,
        staging.stage_cpi_monthly,
        staging.stage_cpi_quarterly,
    ]
    sheet_builders = {
        job.__name__: partial(job, spark, data_dir, warehouse) for job in sheet_jobs
    }
    steps = [
        partial(build_dimensions, spark, mapping, warehouse, release),
        partial(build_unfinished, spark, f"{warehouse}/staging", sheet_builders),
        *(
            partial(
                build_snapshot,
                fact,
                fact.read_raw(spark, data_dir),
                mapping,
                warehouse,
                cutoff,
            )
            for fact in BANK_FACTS
        ),
    ]
    run_concurrently(spark, steps)
    builders = {
        macro.name: partial(macro.build, spark, data_dir, warehouse)
        for macro in MACRO_FACTS
    }
    build_unfinished(spark, f"{warehouse}/mart", builders)


def merge_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: str,
    since: datetime | None,
    until: datetime | None = None,
) -> Mart:
    """Write an incremental load as a pending revision of the stored model, and return the ``Mart`` that can commit it.

    Panel rows loaded in ``[since, until)`` are merged. National sheets always arrive as full snapshots, so a changed
    sheet replaces its staging table. The macro facts are then refreshed from both.
    """
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )
    mart = Mart(spark, warehouse)

    def merge_panel(fact: BankFact) -> None:
        merge_bank_rows(
            mart,
            fact,
            fact.read_raw(spark, data_dir).filter(_loaded_between(since, until)),
            mapping,
        )

    def restage_sheet(dataset: str) -> None:
        schema, parse_rows = staging.NATIONAL_SHEETS[dataset]
        parsed, malformed, _ = parse_rows(
            spark.read.schema(schema).parquet(f"{data_dir}/raw_{dataset}.parquet")
        )
        if (
            not compare_rows(parsed, mart.staged(f"stage_{dataset}"))
            .filter("source_rows != target_rows")
            .isEmpty()
        ):
            mart.stage(f"stage_{dataset}", parsed, malformed, replace=True)

    def refresh_macro_fact(macro: MacroFact) -> None:
        rates = mart.staged("stage_rates")
        prices = mart.staged(macro.prices)
        aligned, rejected = macro.align(mart.fact(macro.bank_fact.name), rates, prices)
        # A macro fact has one row per period end, so it is small enough to compare on the driver.
        changed_dates = [
            row.report_date
            for row in set(aligned.collect()) ^ set(mart.fact(macro.name).collect())
        ]
        mart.revise(
            macro.name,
            changed_dates,
            aligned.filter(F.col("report_date").isin(changed_dates)),
            rejected=rejected,
        )

    panel_steps = [partial(merge_panel, fact) for fact in BANK_FACTS]
    run_concurrently(
        spark,
        [
            *panel_steps,
            *(partial(restage_sheet, dataset) for dataset in staging.NATIONAL_SHEETS),
        ],
    )
    run_concurrently(
        spark, [partial(refresh_macro_fact, macro) for macro in MACRO_FACTS]
    )
    return mart


def refresh_monthly_fact(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: datetime = SNAPSHOT_CUTOFF,
) -> DataFrame:
    """Merge the deliveries loaded since ``cutoff`` into the stored monthly fact.

    If the fact does not exist, a snapshot is first built from the earlier rows. Returns the merged fact with a
    ``change_kind`` column that compares each key's amounts against the initial build.
    """
    raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
        f"{data_dir}/raw_bank_monthly.parquet"
    )
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )
    warehouse = warehouse or create_scratch_folder(spark)

    build_snapshot(MONTHLY_FACT, raw, mapping, warehouse, cutoff)
    mart = Mart(spark, warehouse)
    merge_bank_rows(
        mart, MONTHLY_FACT, raw.filter(F.col("loaded_at") >= cutoff), mapping
    )
    mart.adopt()

    amounts = F.struct(*MONTHLY_AMOUNTS)
    snapshot = F.col("snapshot")
    initial, merged = (
        view.fact(MONTHLY_FACT.name)
        for view in (Mart(spark, warehouse, FIRST_BUILD), mart)
    )
    key_filter = build_changed_key_filter(initial, merged, BANK_KEY)
    (baseline, _), (changed, unchanged) = key_filter.split(initial), key_filter.split(
        merged
    )
    change_kind = (
        F.when(snapshot.isNull(), "INSERTED")
        .when(amounts != snapshot, "UPDATED")
        .otherwise("UNCHANGED")
    )
    compared = changed.join(
        baseline.select(*BANK_KEY, amounts.alias("snapshot")), BANK_KEY, "left"
    )
    compared = compared.select(*MONTHLY_FACT_COLUMNS, change_kind.alias("change_kind"))
    return compared.unionByName(unchanged.withColumn("change_kind", F.lit("UNCHANGED")))


def refresh_analysis_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: datetime = SNAPSHOT_CUTOFF,
    release: Release = RELEASE,
) -> DataFrame:
    """Refresh all four facts with the deliveries loaded since ``cutoff``, and report the changes per date.

    If the model does not exist, it is first built from the earlier rows. Later rows are staged and merged into the bank
    facts, and the macro facts are aligned to their dates. The report is written to ``reports/refreshes`` before the load
    is committed atomically, so readers never see a partial update and an interrupted refresh is safe to rerun.
    """
    warehouse = warehouse or create_scratch_folder(spark)
    build_model(spark, data_dir, warehouse, cutoff, release)
    previous = Mart(spark, warehouse)
    refreshed = merge_model(spark, data_dir, warehouse, since=cutoff)

    summaries, is_after = [], F.col("is_after")
    for name, columns in FACT_COLUMNS.items():
        before = previous.fact(name)
        after = refreshed.fact(name)
        combined = before.withColumn("is_after", F.lit(False)).union(
            after.withColumn("is_after", F.lit(True))
        )
        # Keys can only differ on revised dates. Unchanged rows are counted without shuffling by key.
        is_revised = F.col("report_date").isin(refreshed.revised_dates(name))
        is_changed = F.col("is_changed")
        if "bank_code" not in columns:
            combined = combined.withColumn("is_changed", is_revised)
        else:
            key_filter = build_changed_key_filter(
                before.filter(is_revised), after.filter(is_revised), BANK_KEY
            )
            combined = key_filter.mark(combined, "is_changed")
        row = F.struct(*columns)
        null_cells = sum(F.isnull(column).cast("int") for column in columns)
        count_exprs = [
            F.count_if(~is_after).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
            F.sum(F.when(is_after, 0).otherwise(null_cells)).alias("null_cells_before"),
            F.sum(F.when(is_after, null_cells).otherwise(0)).alias("null_cells_after"),
        ]
        is_updated = (F.min(row) != F.max(row)).alias("is_updated")
        changed = (
            combined.filter(is_changed)
            .groupBy(*MODEL_KEYS[name])
            .agg(*count_exprs, is_updated)
        )
        unchanged = (
            combined.filter(~is_changed).groupBy("report_date").agg(*count_exprs)
        )
        partial_counts = changed.unionByName(unchanged, allowMissingColumns=True)
        date_summary = partial_counts.groupBy(
            F.lit(name).alias("table_name"), "report_date"
        ).agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
            F.count_if(F.col("rows_before") == 0).alias("inserted_rows"),
            F.count_if("is_updated").alias("updated_rows"),
            F.sum("null_cells_before").alias("null_cells_before"),
            F.sum("null_cells_after").alias("null_cells_after"),
        )
        summaries.append(date_summary)
    report_path = f"{warehouse}/reports/refreshes/batch={refreshed.batch}"
    report = publish_table(reduce(DataFrame.unionByName, summaries), report_path)
    refreshed.adopt()
    return report


def snapshot_revisions(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: datetime = SNAPSHOT_CUTOFF,
) -> DataFrame:
    """Summarize, by month and metric, how later deliveries revise the history published before ``cutoff``.

    Run this before committing a new snapshot. A bank that is new in a month counts as added rather than revised, so it
    does not affect the net or largest revision.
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
        staged = staging.type_bank_monthly(raw, mapping.distinct()).accepted

    differences = [
        (F.col(f"current.{amount}") - F.col(f"pinned.{amount}")).alias(amount)
        for amount in MONTHLY_AMOUNTS
    ]
    revisions = (
        facts.build_fact_snapshots(MONTHLY_FACT, staged, cutoff, list(MONTHLY_AMOUNTS))
        .select("report_date", *differences)
        .unpivot("report_date", None, "metric", "revision")
    )
    revision, zero = F.col("revision"), F.lit(0)
    return revisions.groupBy("report_date", "metric").agg(
        F.count(revision).alias("matched_rows"),
        F.count_if(revision.isNull()).alias("added_rows"),
        F.count_if(revision != 0).alias("revised_rows"),
        F.coalesce(F.sum(revision), zero)
        .cast(AMOUNT_TOTAL_TYPE)
        .alias("net_revision_million"),
        F.coalesce(F.max(F.abs(revision)), zero)
        .cast(AMOUNT_TOTAL_TYPE)
        .alias("largest_revision_million"),
    )
