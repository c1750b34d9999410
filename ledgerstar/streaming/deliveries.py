"""Streaming jobs for incoming deliveries: workbook ingestion, monthly totals and daily load quality.

Each job reads a raw table as a file stream, processes the files that have arrived since its last run and then stops.
Checkpoints are stored in ``warehouse`` alongside the tables, so rerunning a job with the same warehouse resumes it.
There are no watermarks, because a restatement can arrive years late and must still be applied. Spark may replay a
micro-batch after a restart, so every sink is safe to replay. A job returns no rows until the first file arrives.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.functions.conversions import (
    AMOUNT_TYPE,
    AMOUNT_TOTAL_TYPE,
    RATIO_TYPE,
    cell_text,
    panel_date,
    to_number,
)
from ledgerstar.layout import (
    BANK_MAPPING,
    CAPITAL_AMOUNTS,
    CAPITAL_RATIOS,
    LIQUIDITY_RATIOS,
    RAW_BANK_MONTHLY,
    RAW_BANK_QUARTERLY,
    SOURCE_MANIFEST,
    WORKBOOK_FILES,
)
from ledgerstar.operators.mart import FIRST_BUILD, Mart
from ledgerstar.operators.publishing import (
    is_published,
    publish_table,
    list_published_batches,
    read_table,
    create_scratch_folder,
    resolve_table_folder,
    temporary_folder,
)
from ledgerstar.plans.facts import MONTHLY_FACT
from ledgerstar.plans.warehouse import MOST_BROADCAST_KEYS, merge_bank_rows
from ledgerstar.sources.workbooks import BLOCKS, explode_range_rows, read_ranges

FILES_PER_BATCH = 10_000
# A quarterly report is late if it is loaded more than this many days after its report date.
LATE_AFTER_DAYS = 90
# Number of salt buckets per institution, used to mitigate join skew.
IDENTIFIER_SALTS = 32

TOTALLED = ["assets_million", "loans_million", "deposits_million"]
INTAKE_LOG = "file_name string, status string, sheets_loaded bigint, rows_loaded bigint, cells_loaded bigint"
TOTALS = ", ".join(
    [
        "report_date date, bank_count bigint",
        *(f"{amount_col} {AMOUNT_TOTAL_TYPE}" for amount_col in TOTALLED),
        "revision int",
    ]
)


def stream_workbook_intake(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest each workbook exactly once as it arrives in the archive, and return the per-file ingestion log.

    The non-empty cells of every manifest range are written to ``raw/workbook_cells``, regardless of sheet layout.
    """
    warehouse = warehouse or create_scratch_folder(spark)
    cells_path = f"{warehouse}/raw/workbook_cells"
    log_path = f"{warehouse}/reports/workbook_intake"
    # A file stream needs a directory or a glob. The braces make the path a glob that also matches a single file.
    workbook_stream = (
        spark.readStream.schema(WORKBOOK_FILES)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{workbook_files.parquet}}")
    )

    def load_batch(files_df: DataFrame, batch_id: int) -> None:
        if not is_published(files_df.sparkSession, f"{log_path}/batch={batch_id}"):
            with temporary_folder(files_df.sparkSession) as temp_dir:
                load_files(files_df, batch_id, temp_dir)

    def load_files(files_df: DataFrame, batch_id: int, temp_dir: str) -> None:
        session = files_df.sparkSession
        manifest_df = session.read.schema(SOURCE_MANIFEST).parquet(
            f"{data_dir}/source_manifest.parquet"
        )

        # Every action on a micro-batch rereads all its columns, so materialize the results that are reused.
        files_df.select("file_name").write.parquet(f"{temp_dir}/names")
        file_names_df = session.read.schema("file_name string").parquet(
            f"{temp_dir}/names"
        )
        entries = manifest_df.join(file_names_df, "file_name", "left_semi")
        read_ranges(files_df, entries, all_present=True).write.parquet(
            f"{temp_dir}/blocks"
        )
        blocks_df = session.read.schema(BLOCKS).parquet(f"{temp_dir}/blocks")

        if not is_published(session, f"{cells_path}/batch={batch_id}"):
            cells_df = explode_range_rows(blocks_df).select(
                "*", F.posexplode("cells").alias("offset", "raw_value")
            )
            non_empty_df = cells_df.filter(F.isnotnull("raw_value")).select(
                "file_name",
                "sheet",
                "kind",
                "row_no",
                (F.col("first_column") + F.col("offset")).alias("column_no"),
                F.get("headers", "offset").alias("header"),
                "raw_value",
            )
            rejected_df = blocks_df.filter(F.isnotnull("reason")).select(
                "file_name", "sheet", "reason"
            )
            publish_table(
                non_empty_df, f"{cells_path}/batch={batch_id}", rejected=rejected_df
            )

        is_first_block = F.col("rows_before") == 0
        file_stats_df = blocks_df.groupBy("file_name").agg(
            F.count_if(is_first_block).alias("entries"),
            F.count_if(is_first_block & F.isnull("reason")).alias("sheets_loaded"),
            F.sum(F.array_size("rows")).alias("rows_loaded"),
            F.sum(F.array_size(F.array_compact(F.flatten("rows")))).alias(
                "cells_loaded"
            ),
        )
        entries = F.col("entries")
        sheets_loaded = F.col("sheets_loaded")
        status = (
            F.when(entries == 0, "UNLISTED")
            .when(sheets_loaded == 0, "FAILED")
            .when(sheets_loaded < entries, "PARTIAL")
            .otherwise("LOADED")
        )
        log_df = file_names_df.join(file_stats_df, "file_name", "left").fillna(0)
        log_df = log_df.select(
            "file_name",
            status.alias("status"),
            "sheets_loaded",
            "rows_loaded",
            "cells_loaded",
        )
        publish_table(log_df, f"{log_path}/batch={batch_id}")

    query = (
        workbook_stream.writeStream.foreachBatch(load_batch)
        .option("checkpointLocation", f"{warehouse}/checkpoints/workbook_intake")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    log_dirs = [
        resolve_table_folder(spark, f"{log_path}/batch={batch_id}")
        for batch_id in list_published_batches(spark, log_path)
    ]
    return (
        spark.read.parquet(*log_dirs)
        if log_dirs
        else spark.createDataFrame([], INTAKE_LOG)
    )


def stream_monthly_totals(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Incrementally update the monthly fact table and its all-bank totals from deliveries and restatements.

    The fact table holds the state. Each micro-batch is staged and merged into it and its history, so a restatement
    takes precedence regardless of arrival order and is visible to every report. Only months changed since the previous
    totals (by this stream, another load or a restore) are re-aggregated. The latest batch of ``mart/monthly_totals``
    holds the current totals.
    """
    warehouse = warehouse or create_scratch_folder(spark)
    totals_path = f"{warehouse}/mart/monthly_totals"
    monthly_stream = (
        spark.readStream.schema(RAW_BANK_MONTHLY)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{raw_bank_monthly.parquet}}")
        .drop("institution_name", "cash_held", "securities_held", "footnote")
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        session = batch_df.sparkSession
        if is_published(session, f"{totals_path}/batch={batch_id}"):
            return
        mapping_df = session.read.schema(BANK_MAPPING).parquet(
            f"{data_dir}/bank_mapping.parquet"
        )
        mart = Mart(session, warehouse)
        merge_bank_rows(mart, MONTHLY_FACT, batch_df, mapping_df)
        mart.adopt()

        previous_totals_df = (
            read_table(session, f"{totals_path}/batch={batch_id - 1}")
            if batch_id
            else None
        )
        # The totals have one row per month end, each recording the fact revision it was aggregated from.
        previous_revisions = (
            previous_totals_df.select("report_date", "revision").collect()
            if batch_id
            else []
        )
        is_unchanged = F.col("report_date").isin(
            [
                day
                for day, revision in previous_revisions
                if revision == mart.batch_of.get((MONTHLY_FACT.name, day), FIRST_BUILD)
            ]
        )
        changed_fact_df = mart.fact(MONTHLY_FACT.name, with_lineage=True).filter(
            ~is_unchanged
        )
        totals_df = changed_fact_df.groupBy("report_date").agg(
            F.count("*").alias("bank_count"),
            *[
                F.sum(amount_col).cast(AMOUNT_TOTAL_TYPE).alias(amount_col)
                for amount_col in TOTALLED
            ],
            F.max("batch").alias("revision"),
        )
        if batch_id:
            totals_df = totals_df.unionByName(previous_totals_df.filter(is_unchanged))
        publish_table(totals_df, f"{totals_path}/batch={batch_id}")

    query = (
        monthly_stream.writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", f"{warehouse}/checkpoints/monthly_totals")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

    latest_batch_id = next(list_published_batches(spark, totals_path), -1)
    totals_df = (
        read_table(spark, f"{totals_path}/batch={latest_batch_id}")
        if latest_batch_id >= 0
        else spark.createDataFrame([], TOTALS)
    )
    ratio = F.try_divide(F.col("loans_million").cast("double"), "deposits_million")
    return totals_df.drop("revision").withColumn("loan_to_deposit", ratio)


def stream_load_quality(
    spark: SparkSession,
    data_dir: str,
    warehouse: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Count quality issues in quarterly rows per UTC load date: unmapped banks, invalid dates or numbers, late reports.

    The running counts are kept in streaming state, one small row per date. Each micro-batch appends the updated counts
    for the affected dates to ``reports/load_quality``, where the highest batch ID for a date holds its current counts.
    """
    warehouse = warehouse or create_scratch_folder(spark)
    counts_path = f"{warehouse}/reports/load_quality"
    mapping_df = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )
    quarterly_stream = (
        spark.readStream.schema(RAW_BANK_QUARTERLY)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{data_dir}/{{raw_bank_quarterly.parquet}}")
    )

    column_types = dict.fromkeys(CAPITAL_AMOUNTS.values(), AMOUNT_TYPE) | dict.fromkeys(
        CAPITAL_RATIOS + LIQUIDITY_RATIOS, RATIO_TYPE
    )
    parse_failures = [
        to_number(name, dtype).isNull() & cell_text(name).isNotNull()
        for name, dtype in column_types.items()
    ]
    parsed_df = quarterly_stream.select(
        F.date_from_unix_date(
            F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int")
        ).alias("load_date"),
        cell_text("abn").alias("abn"),
        F.pmod(F.hash("row_id"), F.lit(IDENTIFIER_SALTS)).alias("salt"),
        panel_date("period").alias("report_date"),
        panel_date("entity_quarter_end").alias("entity_date"),
        reduce(or_, parse_failures).alias("has_bad_number"),
    )
    identifiers_df = mapping_df.select(
        cell_text("bank_abn").alias("abn"), F.lit(True).alias("is_mapped")
    ).distinct()
    if identifiers_df.count() <= MOST_BROADCAST_KEYS:
        joined_df = parsed_df.join(F.broadcast(identifiers_df), "abn", "left")
    else:
        # Adaptive query execution is disabled in stateful streams, so salt the join to handle skew from one institution.
        # Spark's size estimate ignores the exploded salts, so without the hint it would broadcast the salted table.
        salted_df = identifiers_df.withColumn(
            "salt", F.explode(F.sequence(F.lit(0), F.lit(IDENTIFIER_SALTS - 1)))
        )
        joined_df = parsed_df.join(salted_df.hint("merge"), ["abn", "salt"], "left")
    metrics = {
        "row_count": F.count("*"),
        "unmapped_rows": F.count_if(F.isnull("is_mapped")),
        "invalid_date_rows": F.count_if(
            F.isnull("report_date") | F.isnull("entity_date")
        ),
        "bad_number_rows": F.count_if("has_bad_number"),
        "late_rows": F.count_if(
            F.datediff("load_date", "report_date") > LATE_AFTER_DAYS
        ),
    }
    daily_counts_df = joined_df.groupBy("load_date").agg(
        *[expr.alias(name) for name, expr in metrics.items()]
    )

    def append_counts(updated_counts_df: DataFrame, batch_id: int) -> None:
        # One row per date fits in a single file. A replayed batch appends identical counts, so the result is unaffected.
        updated_counts_df.withColumn("batch", F.lit(batch_id)).repartition(
            1
        ).write.mode("append").parquet(counts_path)

    query = (
        daily_counts_df.writeStream.outputMode("update")
        .foreachBatch(append_counts)
        .option("checkpointLocation", f"{warehouse}/checkpoints/load_quality")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if not is_published(spark, counts_path):
        return spark.createDataFrame([], daily_counts_df.schema)
    history_df = spark.read.parquet(counts_path)
    return history_df.groupBy("load_date").agg(
        *[F.max_by(name, "batch").alias(name) for name in metrics]
    )
