"""Jobs for an incrementally loaded model: version history, point-in-time reads, maintenance and reconciliation.

Every load updates staging, the bank facts and their histories in a single ``Mart`` revision, whichever job runs it.
These jobs therefore return the same rows whether the warehouse was rebuilt, refreshed or loaded by streaming.
"""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial, reduce
from itertools import pairwise
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.layout import (
    BANK_KEY,
    BANK_MAPPING,
    FACT_COLUMNS,
    MODEL_KEYS,
    RELEASE,
    SNAPSHOT_CUTOFF,
    Release,
)
from ledgerstar.operators import history
from ledgerstar.operators.mart import FIRST_BUILD, Mart
from ledgerstar.operators.publishing import (
    is_published,
    next_batch_id,
    publish_table,
    list_published_batches,
    read_table,
    create_scratch_folder,
)
from ledgerstar.operators.sieves import build_changed_key_filter
from ledgerstar.plans import fact_checks
from ledgerstar.plans.facts import BANK_FACTS, MACRO_FACTS, BankFact, validate_fact_rows
from ledgerstar.plans.warehouse import (
    build_model,
    build_snapshot,
    merge_bank_rows,
    merge_model,
    run_concurrently,
)

# Timestamp boundaries between consecutive loads.
LOAD_CUTOFFS = (SNAPSHOT_CUTOFF, datetime(2026, 5, 1, tzinfo=UTC))
# Yields bank fact files of roughly 100-200 MB.
ROWS_PER_BUCKET = 2_000_000


def fact_version_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoff: datetime = SNAPSHOT_CUTOFF,
) -> DataFrame:
    """Update the stored history of both bank facts and return every version with its validity interval.

    If the facts do not exist yet, they are built from the rows loaded before ``cutoff`` and the remaining rows are
    merged in. Otherwise, all raw rows missing from the history are merged in, including late-arriving rows.

    Resubmitting unchanged values does not create a version, but reverting to older values does. ``changed_columns``
    lists the columns that differ from the previous version. The stored history also contains the values of each
    version; see ``fact_as_of``.
    """
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )
    mart = Mart(spark, warehouse or create_scratch_folder(spark))

    def update_history(fact: BankFact) -> None:
        raw = fact.read_raw(spark, data_dir)
        is_new = not is_published(spark, f"{mart.warehouse}/mart/{fact.name}")
        build_snapshot(fact, raw, mapping, mart.warehouse, cutoff)
        history.store_history(mart, fact.name)
        merge_bank_rows(
            mart,
            fact,
            raw.filter(F.col("loaded_at") >= cutoff) if is_new else raw,
            mapping,
        )

    run_concurrently(spark, [partial(update_history, fact) for fact in BANK_FACTS])
    mart.adopt()
    columns = [
        *BANK_KEY,
        "version_no",
        "row_id",
        F.col("loaded_at").alias("valid_from"),
        "valid_to",
        "changed_columns",
    ]
    tables = [
        history.read_versions(mart, fact.name).select(
            F.lit(fact.name).alias("table_name"), *columns
        )
        for fact in BANK_FACTS
    ]
    return reduce(DataFrame.unionByName, tables)


def fact_as_of(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    table: str = "fact_bank_monthly",
    cutoff: datetime = SNAPSHOT_CUTOFF,
) -> DataFrame:
    """Read a bank fact as of just before ``cutoff``, to reproduce a report whose data has since been restated.

    With a ``warehouse``, this only filters the stored history and does not require the raw tables. Without one,
    the fact and its history are first built from all raw rows.
    """
    if not (fact := next((fact for fact in BANK_FACTS if fact.name == table), None)):
        raise ValueError(
            f"only the bank facts have a history, and {table!r} is not one of them"
        )
    if not warehouse:
        mapping = spark.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        warehouse = create_scratch_folder(spark)
        build_snapshot(
            fact, fact.read_raw(spark, data_dir), mapping, warehouse, cutoff=None
        )
    return history.as_of(Mart(spark, warehouse), table, cutoff)


def restore_model(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    load: int | None = None,
    release: Release = RELEASE,
) -> DataFrame:
    """Roll back a stored model to an earlier ``load`` and report the affected row counts per fact and date.

    This reverts a bad delivery in staging, the facts and their histories in one step. It republishes that load's index
    as the latest, so it copies and deletes no rows, is safe to rerun, and is itself reversible. Load -1 is the initial
    build. Rows that remain in the raw tables are reloaded by the next refresh that covers their load time.

    Without a ``warehouse``, this is a dry run on a scratch model that by default rolls back all loads since the
    snapshot cutoff. Only dates that the two snapshots read from different revisions are compared.
    """
    if not warehouse:
        warehouse, load = create_scratch_folder(spark), (
            FIRST_BUILD if load is None else load
        )
        build_model(spark, data_dir, warehouse, SNAPSHOT_CUTOFF, release)
        merge_model(spark, data_dir, warehouse, since=SNAPSHOT_CUTOFF).adopt()
    current = Mart(spark, warehouse)
    # A warehouse created by a streaming or append job contains only the monthly fact.
    if not (
        fact_names := [
            name
            for name in FACT_COLUMNS
            if is_published(spark, f"{warehouse}/mart/{name}")
        ]
    ):
        raise FileNotFoundError(f"{warehouse} holds no fact")
    if load is None:
        raise ValueError(f"name the load to go back to; the latest is {current.load}")
    target = Mart(spark, warehouse, load)
    changes = []
    is_after = F.col("is_after")

    for name in fact_names:
        is_revised, row = F.col("report_date").isin(
            current.differing_dates(target, name)
        ), F.struct(*FACT_COLUMNS[name])
        snapshots = [mart.fact(name).filter(is_revised) for mart in (current, target)]
        combined = (
            snapshots[0]
            .withColumn("is_after", F.lit(False))
            .union(snapshots[1].withColumn("is_after", F.lit(True)))
        )
        # Rows identical in both snapshots are only counted. Macro facts are too small to benefit from this.
        if "bank_code" in combined.columns:
            combined = build_changed_key_filter(*snapshots, BANK_KEY).mark(
                combined, "is_changed"
            )
        else:
            combined = combined.withColumn("is_changed", F.lit(True))
        count_exprs = [
            F.count_if(~is_after).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
        ]
        is_changed = (F.min(row) != F.max(row)).alias("is_changed")
        changed = (
            combined.filter("is_changed")
            .groupBy(*MODEL_KEYS[name])
            .agg(*count_exprs, is_changed)
        )
        unchanged = (
            combined.filter("NOT is_changed").groupBy("report_date").agg(*count_exprs)
        )
        partial_counts = changed.unionByName(unchanged, allowMissingColumns=True)
        counts = partial_counts.groupBy(
            F.lit(name).alias("table_name"), "report_date"
        ).agg(
            F.sum("rows_before").alias("rows_before"),
            F.sum("rows_after").alias("rows_after"),
            F.count_if(F.col("rows_after") == 0).alias("removed_rows"),
            F.count_if(F.col("rows_before") == 0).alias("added_rows"),
            F.count_if("is_changed").alias("changed_rows"),
        )
        changes.append(
            counts.filter(F.greatest("removed_rows", "added_rows", "changed_rows") > 0)
        )

    report_dir = f"{warehouse}/reports/restores"
    report = publish_table(
        reduce(DataFrame.unionByName, changes),
        f"{report_dir}/batch={next_batch_id(spark, report_dir)}",
    )
    current.restore(target)
    current.adopt()
    return report


def cluster_bank_facts(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Write a copy of each bank fact bucketed by bank, and return the row and bank counts of each copy.

    The facts are partitioned by date, which suits loads and report pages. Period-over-period comparisons scan each
    bank's history instead, and can read the bucketed copy without a shuffle. After later loads, they shuffle only the
    revised dates until this job is rerun. Facts missing from the warehouse are first built from the raw panels.
    """
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )
    mart = Mart(spark, warehouse or create_scratch_folder(spark))
    counts = []

    def write_bucketed_fact(fact: BankFact) -> None:
        build_snapshot(
            fact, fact.read_raw(spark, data_dir), mapping, mart.warehouse, cutoff=None
        )
        num_buckets = max(
            ceil(mart.fact(fact.name).count() / rows_per_bucket),
            spark.sparkContext.defaultParallelism,
        )
        mart.store_by_bank(
            fact.name,
            min(
                num_buckets,
                int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
            ),
        )

    run_concurrently(spark, [partial(write_bucketed_fact, fact) for fact in BANK_FACTS])
    for fact in BANK_FACTS:
        rows_per_bank = mart.fact_by_bank(fact.name).groupBy("bank_code").count()
        count_exprs = [
            F.sum("count").alias("row_count"),
            F.count("*").alias("bank_count"),
        ]
        counts.append(
            rows_per_bank.agg(F.lit(fact.name).alias("table_name"), *count_exprs)
        )
    return reduce(DataFrame.unionByName, counts).fillna(0)


def reconcile_each_load(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    cutoffs: Sequence[datetime] = LOAD_CUTOFFS,
    release: Release = RELEASE,
) -> DataFrame:
    """Load both panels incrementally into one stored model, reconciling the facts with staging after each load.

    The ``cutoffs`` split the rows by load time. The first load builds the model, and each later load is merged into
    staging and the facts in a single revision. The ``reconcile_staged_rows`` report is then published under
    ``reports/loads``. A rerun skips loads that already have a report, except the last, which ingests any newly
    arrived rows and is reconciled again.
    """
    warehouse = warehouse or create_scratch_folder(spark)
    bounds = [None, *sorted(cutoffs), None]
    reports = []
    for load_no, (since, until) in enumerate(pairwise(bounds), start=1):
        report_dir = f"{warehouse}/reports/loads/load-{load_no}"
        batch = next(list_published_batches(spark, report_dir), None)
        if batch is None or until is None:
            if load_no == 1:
                build_model(spark, data_dir, warehouse, until, release)
            if load_no > 1 or batch is not None:
                merge_model(
                    spark, data_dir, warehouse, since if batch is None else None, until
                ).adopt()
            report = reconcile_staged_rows(Mart(spark, warehouse))
            batch = next_batch_id(spark, report_dir)
            publish_table(
                report.select(F.lit(load_no).alias("load_no"), "*").coalesce(1),
                f"{report_dir}/batch={batch}",
            )
        reports.append(read_table(spark, f"{report_dir}/batch={batch}"))
    return reduce(DataFrame.unionByName, reports)


def reconcile_staged_rows(mart: Mart) -> DataFrame:
    """Reconcile each stored fact with staging. A fact passes if it has no extra rows and no unexplained missing rows.

    ``refused_rows`` counts source rows that fail validation or belong to a macro date that cannot be aligned.
    ``superseded_rows`` counts valid rows replaced by another row with the same key. Both are recomputed from staging
    rather than read from what the loads recorded, so a load that lost or changed a row cannot mask the error.
    """
    staged = fact_checks.read_staging_tables(mart)
    facts = {name: mart.fact(name) for name in FACT_COLUMNS}
    sources = fact_checks.build_fact_sources(staged, facts)
    copies = F.col("copies")
    excluded = []
    for fact in BANK_FACTS:
        valid_rows, invalid_rows = validate_fact_rows(
            sources[fact.name], fact.required, fact.grain
        )
        superseded = valid_rows.groupBy(*BANK_KEY).agg(
            (F.sum(copies) - 1).alias("superseded_rows")
        )
        rows = superseded.unionByName(
            invalid_rows.select(copies.alias("refused_rows")), allowMissingColumns=True
        )
        excluded.append(
            rows.select(
                F.lit(fact.name).alias("table_name"), "refused_rows", "superseded_rows"
            )
        )
    for macro in MACRO_FACTS:
        rejected = macro.align(
            facts[macro.bank_fact.name], staged["stage_rates"], staged[macro.prices]
        ).rejected
        rows = sources[macro.name].join(rejected, "report_date", "left_semi")
        excluded.append(rows.select(F.lit(macro.name), copies, F.lit(0)))

    metrics = ["refused_rows", "superseded_rows"]
    excluded = (
        reduce(DataFrame.union, excluded)
        .groupBy("table_name")
        .agg(*[F.sum(name).alias(name) for name in metrics])
    )
    is_reconciled = (F.col("only_in_fact") == 0) & (
        F.col("only_in_source") == sum(map(F.col, metrics))
    )
    comparison = (
        fact_checks.count_differences(sources, facts)
        .join(excluded, "table_name", "left")
        .fillna(0)
    )
    return comparison.withColumn(
        "status", F.when(is_reconciled, "PASS").otherwise("FAIL")
    )
