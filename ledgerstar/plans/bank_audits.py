"""Data quality audits for the raw bank panels and the manually maintained bank mapping.

These jobs run before staging. They only profile the data and never repair or drop values. A raw row is counted
once per matching mapping row, so duplicate mapping rows are aggregated into a ``copies`` weight before the join.
This gives the same counts while avoiding join fan-out from the duplicates.
"""

import itertools
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerstar.functions.conversions import (
    AMOUNT_TYPE,
    DIGITS_PATTERN,
    NUMBER_PATTERN,
    cell_text,
    panel_date,
    pushdown_barrier,
    period_end,
    period_number,
    quarter_label_date,
    to_number,
)
from ledgerstar.layout import (
    BANK_KEY,
    BANK_MAPPING,
    CAPITAL_AMOUNTS,
    CAPITAL_RATIOS,
    LIQUIDITY_RATIOS,
    LOAD_ORDER,
    MONTH,
    MONTHLY_AMOUNTS,
    QUARTER,
    RAW_BANK_MONTHLY,
    RAW_BANK_QUARTERLY,
    RAW_CPI_DETAIL,
    RAW_CPI_MONTHLY,
    RAW_CPI_QUARTERLY,
    RAW_RATES,
    REPORT_SELECTIONS,
    SERIES_REGISTER,
    SHEET_BLOCKS,
    SOURCE_MANIFEST,
    WORKBOOK_FILES,
)
from ledgerstar.operators.checks import audit_calendar, count_issues, profile_cells
from ledgerstar.operators.publishing import (
    is_published,
    publish_table,
    read_table,
    create_scratch_folder,
)
from ledgerstar.plans.staging import SERIES_ID_ROW

# The quarterly panel contains both amounts and ratios, so audit both with a decimal scale of six.
QUARTERLY_NUMBER = "decimal(20,6)"

# Number of salt buckets used to spread the edges of one identifier or name across join keys.
LINK_SALTS = 256


# Initial panel profiling


def raw_schema_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the schemas of all twelve raw tables and report each column's type and null count.

    Other jobs read these tables with a declared schema, which silently fills missing columns with nulls. A
    declared column therefore fails this audit if it is missing or stored with a different type.
    """
    table_schemas = {
        "bank_mapping": BANK_MAPPING,
        "raw_bank_monthly": RAW_BANK_MONTHLY,
        "raw_bank_quarterly": RAW_BANK_QUARTERLY,
        "raw_rates": RAW_RATES,
        "raw_cpi_monthly": RAW_CPI_MONTHLY,
        "raw_cpi_quarterly": RAW_CPI_QUARTERLY,
        "raw_cpi_detail": RAW_CPI_DETAIL,
        "series_register": SERIES_REGISTER,
        "sheet_blocks": SHEET_BLOCKS,
        "workbook_files": WORKBOOK_FILES,
        "source_manifest": SOURCE_MANIFEST,
        "report_selections": REPORT_SELECTIONS,
    }
    audits = []
    for name, schema in table_schemas.items():
        raw = spark.read.parquet(f"{data_dir}/{name}.parquet")
        stored_types = dict(raw.dtypes)
        declared_types = {
            field.name: field.dataType.simpleString()
            for field in StructType.fromDDL(schema)
        }
        column_stats = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.lit(stored_types.get(column)).cast("string").alias("stored_type"),
                F.lit(declared_types.get(column)).cast("string").alias("declared_type"),
                F.count("*").alias("row_count"),
                (
                    F.count_if(F.isnull(f"`{column}`"))
                    if column in stored_types
                    else F.count("*")
                ).alias("null_count"),
            )
            for column in declared_types | stored_types
        ]
        profile = raw.agg(F.array(*column_stats).alias("columns"))
        audits.append(
            profile.select(F.lit(name).alias("table_name"), F.inline("columns"))
        )

    expected = F.col("declared_type")
    status = (
        F.when(expected.isNull(), "INFO")
        .when(F.col("stored_type") == expected, "PASS")
        .otherwise("FAIL")
    )
    return reduce(DataFrame.unionByName, audits).withColumn("status", status)


def raw_preview(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the most recently loaded monthly rows with their raw values.

    Use this to inspect the source text before deciding how to parse it.
    """
    raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
        f"{data_dir}/raw_bank_monthly.parquet"
    )
    preview_cols = ["row_id", "period", "abn", "institution_name", "loans", "deposits"]
    sort_order = [F.desc("loaded_at"), F.desc("row_id")]
    latest_rows = (
        raw.select("loaded_at", *preview_cols).orderBy(*sort_order).limit(count)
    )
    # An unpartitioned window is safe here because it runs after the limit.
    return latest_rows.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("position"),
        *preview_cols,
    )


def approx_panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the monthly panel by year and overall, with exact row counts and approximate distinct counts.

    Builds one HyperLogLog sketch of institutions per month. The union of the sketches estimates distinct
    institutions and the sum of their estimates gives institution-months, which avoids shuffling identifiers.
    """
    raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
        f"{data_dir}/raw_bank_monthly.parquet"
    )
    valid_rows = raw.select(
        pushdown_barrier({"abn": cell_text("abn"), "report_date": panel_date("period")})
    ).dropna()
    monthly_stats = valid_rows.groupBy(
        F.year("report_date").alias("calendar_year"), F.month("report_date")
    ).agg(
        F.count("*").alias("row_count"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        F.hll_sketch_agg("abn", 14).alias("sketch"),
    )
    # An unmerged sketch's estimate depends on row order. A union with itself makes it order-independent.
    merged_sketch = F.hll_union_agg("sketch")
    return monthly_stats.rollup("calendar_year").agg(
        F.sum("row_count").alias("row_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch)).alias(
            "institutions"
        ),
        F.sum(F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))).alias(
            "institution_months"
        ),
    )


def top_duplicate_keys(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Return the most duplicated (abn, period) keys in the monthly panel and the total number of duplicate keys.

    Keys are compared as raw strings. A high count suggests that a source is repeatedly resending its history.
    """
    raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
        f"{data_dir}/raw_bank_monthly.parquet"
    )
    key_counts = raw.groupBy("abn", "period").agg(F.count("*").alias("duplicate_count"))
    duplicates = key_counts.filter(F.col("duplicate_count") > 1)
    sort_order = [
        F.desc("duplicate_count"),
        F.asc_nulls_last("abn"),
        F.asc_nulls_last("period"),
    ]
    top_duplicates = duplicates.orderBy(*sort_order).limit(count)
    # An unpartitioned window is safe here because it runs after the limit.
    ranked = top_duplicates.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("position"), "*"
    )
    return ranked.withColumn("total_groups", duplicates.agg(F.count("*")).scalar())


def serial_date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each distinct raw date string parses and which period labelling conventions it matches.

    Returns one row per source and string. The verdict is BLANK, MALFORMED, OUT_OF_RANGE, DIGITS or NUMERIC.
    NUMERIC covers values with a fraction or exponent, which only the bank panels accept.
    """
    monthly = spark.read.schema(RAW_BANK_MONTHLY).parquet(
        f"{data_dir}/raw_bank_monthly.parquet"
    )
    quarterly = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
        f"{data_dir}/raw_bank_quarterly.parquet"
    )
    detail = spark.read.schema(RAW_CPI_DETAIL).parquet(
        f"{data_dir}/raw_cpi_detail.parquet"
    )

    date_counts = (
        monthly.select(
            F.lit("monthly").alias("source"), F.col("period").alias("date_text")
        )
        .union(quarterly.select(F.lit("quarterly"), "period"))
        .union(
            detail.filter(F.col("row_no") > SERIES_ID_ROW).select(
                F.lit("detail"), F.get("cells", 0)
            )
        )
        .groupBy("source", "date_text")
        .agg(F.count("*").alias("row_count"))
    )
    date_text = F.col("date_text")
    report_date = F.col("report_date")
    parse_status = (
        F.when(cell_text(date_text).isNull(), "BLANK")
        .when(~date_text.rlike(NUMBER_PATTERN), "MALFORMED")
        .when(report_date.isNull(), "OUT_OF_RANGE")
        .when(date_text.rlike(DIGITS_PATTERN), "DIGITS")
        .otherwise("NUMERIC")
    )
    return date_counts.withColumn("report_date", panel_date(date_text)).select(
        "source",
        date_text,
        "row_count",
        parse_status.alias("verdict"),
        report_date,
        F.last_day(report_date).alias("month_end"),
        period_end(report_date, QUARTER).alias("quarter_end"),
        (F.dayofmonth(report_date) == 1).alias("is_month_start"),
        (report_date == F.last_day(report_date)).alias("is_month_end"),
        (report_date == period_end(report_date, QUARTER)).alias("is_quarter_end"),
        (report_date == quarter_label_date(report_date)).alias("is_quarter_label"),
    )


# Date and value audits for mapped banks


def audit_bank_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the matched raw row count and reporting calendar completeness for each bank code.

    Returns one row per panel and code. Unmatched codes are retained with zero counts, since they usually indicate
    an incorrect identifier in the mapping.
    """
    monthly = spark.read.schema(RAW_BANK_MONTHLY).parquet(
        f"{data_dir}/raw_bank_monthly.parquet"
    )
    quarterly = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
        f"{data_dir}/raw_bank_quarterly.parquet"
    )
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )

    banks = mapping.groupBy("bank_code", cell_text("bank_abn").alias("abn")).agg(
        F.count("*").alias("copies")
    )
    # Zero-weight placeholder rows keep unmatched banks in the result.
    placeholders = mapping.select("bank_code", F.lit(0).alias("copies"))
    audits = []
    for source, raw, grain in [
        ("monthly", monthly, MONTH),
        ("quarterly", quarterly, QUARTER),
    ]:
        parsed = raw.select(
            cell_text("abn").alias("abn"), panel_date("period").alias("report_date")
        )
        rows = parsed.join(banks, "abn").unionByName(
            placeholders, allowMissingColumns=True
        )
        audit = audit_calendar(
            rows,
            grain,
            period_end("report_date", grain),
            by=["bank_code"],
            weight=F.col("copies"),
        )
        audits.append(audit.withColumn("source", F.lit(source)))
    return reduce(DataFrame.unionByName, audits).select(
        "source",
        "bank_code",
        F.col("row_count").alias("matched_rows"),
        "invalid_dates",
        "first_date",
        "last_date",
        "bad_label_rows",
        "period_count",
        "duplicate_periods",
        "missing_periods",
    )


def audit_bank_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the mapped banks' raw amounts and ratios for blank, unparseable, negative and zero values.

    Returns one row per panel and column, showing how much data would be quarantined or missing once staged.
    """
    monthly = spark.read.schema(RAW_BANK_MONTHLY).parquet(
        f"{data_dir}/raw_bank_monthly.parquet"
    )
    quarterly = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
        f"{data_dir}/raw_bank_quarterly.parquet"
    )
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )

    banks = mapping.groupBy("bank_code", cell_text("bank_abn").alias("abn")).agg(
        F.count("*").alias("copies")
    )
    # A zero-weight placeholder row keeps every metric in the result when the join is empty.
    placeholder = spark.range(1, numPartitions=1).select(F.lit(0).alias("copies"))
    panels = [
        ("monthly", monthly, list(MONTHLY_AMOUNTS.values()), AMOUNT_TYPE),
        (
            "quarterly",
            quarterly,
            [*CAPITAL_AMOUNTS.values(), *CAPITAL_RATIOS, *LIQUIDITY_RATIOS],
            QUARTERLY_NUMBER,
        ),
    ]
    profiles = []
    for source, raw, metrics, decimal_type in panels:
        cells = (
            raw.select(cell_text("abn").alias("abn"), *metrics)
            .join(banks, "abn")
            .unionByName(placeholder, allowMissingColumns=True)
            .unpivot("copies", metrics, "metric", "raw_value")
            .withColumn("number", to_number("raw_value", decimal_type))
        )
        profile = profile_cells(cells, by=["metric"], weight=F.col("copies"))
        profiles.append(profile.select(F.lit(source).alias("source"), "*"))
    return reduce(DataFrame.unionByName, profiles)


def audit_quarterly_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the publication date with the institution-reported date in the quarterly panel.

    The model keys each quarter on the publication date alone, which is only safe if the two match. Returns one row
    per issue type.
    """
    raw = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
        f"{data_dir}/raw_bank_quarterly.parquet"
    )
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )

    banks = mapping.groupBy("bank_code", cell_text("bank_abn").alias("abn")).agg(
        F.count("*").alias("copies")
    )
    matched = raw.select(
        cell_text("abn").alias("abn"),
        panel_date("period").alias("report_date"),
        panel_date("entity_quarter_end").alias("entity_date"),
    ).join(banks, "abn")
    report_date = F.col("report_date")
    entity_date = F.col("entity_date")
    issues = {
        "invalid_period_dates": report_date.isNull(),
        "invalid_entity_dates": entity_date.isNull(),
        "period_not_quarter_end": report_date != period_end(report_date, QUARTER),
        "entity_not_quarter_end": entity_date != period_end(entity_date, QUARTER),
        "period_entity_mismatch": report_date != entity_date,
    }
    return (
        count_issues(matched, BANK_KEY, issues, weight=F.col("copies"))
        .select(*issues, F.col("duplicate_keys").alias("duplicate_bank_period_groups"))
        .unpivot([], None, "check_name", "issue_count")
    )


def liquidity_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting date range and number of missing quarters for each bank and liquidity ratio.

    These ratios were introduced later and apply to different banks, so a blank only counts as a gap if it falls
    within the bank's date range for that ratio.
    """
    raw = spark.read.schema(RAW_BANK_QUARTERLY).parquet(
        f"{data_dir}/raw_bank_quarterly.parquet"
    )
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )

    metrics = {"LCR": "lcr_ratio", "NSFR": "nsfr_ratio", "MLH": "mlh_ratio"}
    banks = mapping.select("bank_code", cell_text("bank_abn").alias("abn")).distinct()
    reported_flags = raw.select(
        cell_text("abn").alias("abn"),
        panel_date("period").alias("report_date"),
        *[
            to_number(ratio, QUARTERLY_NUMBER).isNotNull().alias(metric)
            for metric, ratio in metrics.items()
        ],
    )
    availability = (
        reported_flags.join(banks, "abn")
        .groupBy(*BANK_KEY)
        .agg(*[F.bool_or(metric).alias(metric) for metric in metrics])
        .unpivot(BANK_KEY, list(metrics), "metric", "observed")
    )
    observed_date = F.when(F.col("observed"), F.col("report_date"))
    date_ranges = availability.groupBy("bank_code", "metric").agg(
        F.count(observed_date).alias("valid_quarters"),
        F.min(observed_date).alias("first_date"),
        F.max(observed_date).alias("last_date"),
    )
    expected_quarters = (
        period_number("last_date", QUARTER) - period_number("first_date", QUARTER) + 1
    )
    return date_ranges.withColumn("gaps", expected_quarters - F.col("valid_quarters"))


# Bank mapping audits


def unmapped_institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List institutions in the monthly panel that are missing from the mapping and so excluded from the model.

    Returns one row per trimmed identifier, with its latest name to help with mapping maintenance. All blank
    identifiers are grouped into one row.
    """
    raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
        f"{data_dir}/raw_bank_monthly.parquet"
    )
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )

    # Pre-aggregate so the join handles one row per institution, regardless of skew.
    institutions = (
        raw.withColumns({"abn": cell_text("abn"), "report_date": panel_date("period")})
        .groupBy("abn")
        .agg(
            F.count("*").alias("row_count"),
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.max_by("institution_name", F.struct(*LOAD_ORDER)).alias("latest_name"),
        )
    )
    return institutions.join(
        mapping.select(cell_text("bank_abn").alias("abn")).distinct(),
        "abn",
        "left_anti",
    )


def bank_dimension_audit(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the mapping as the bank dimension and audit each bank code for issues that would break lookups.

    A code fails if it is duplicated, has a blank field or shares an identifier with another code. Monthly rows
    whose name is not mapped to the code are counted as a warning only. If the dimension already exists in the
    warehouse, it is audited without being overwritten.
    """
    mapping = spark.read.schema(BANK_MAPPING).parquet(
        f"{data_dir}/bank_mapping.parquet"
    )
    raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
        f"{data_dir}/raw_bank_monthly.parquet"
    )
    path = f"{warehouse or create_scratch_folder(spark)}/core/dim_bank"
    dimension = (
        read_table(spark, path)
        if is_published(spark, path)
        else publish_table(mapping, path)
    )

    banks = dimension.select(
        "bank_code",
        cell_text("bank_abn").alias("abn"),
        cell_text("bank_name").alias("name"),
    )
    has_blank = cell_text("bank_code").isNull() | F.isnull("abn") | F.isnull("name")
    mapping_counts = banks.select(
        "bank_code",
        F.lit(1).alias("mapping_rows"),
        has_blank.cast("int").alias("blank_rows"),
    )

    identifiers = banks.filter(F.isnotnull("abn")).select("bank_code", "abn").distinct()
    # Count every identifier as shared, then subtract those that map to exactly one bank code.
    abn_counts = identifiers.select(
        "bank_code", F.lit(1).alias("abn_count"), F.lit(1).alias("shared_abns")
    )
    codes_per_abn = identifiers.groupBy("abn").agg(
        F.count("*").alias("owners"), F.max("bank_code").alias("bank_code")
    )
    unshared_adjustments = codes_per_abn.filter(F.col("owners") == 1).select(
        "bank_code", F.lit(-1).alias("shared_abns")
    )

    raw_counts = raw.groupBy(
        cell_text("abn").alias("abn"), cell_text("institution_name").alias("name")
    ).count()
    known_names = banks.select(
        F.col("bank_code").alias("known_code"), F.col("name").alias("known_name")
    ).distinct()
    is_known_name = F.col("bank_code").eqNullSafe(F.col("known_code")) & (
        F.col("name") == F.col("known_name")
    )
    matched_counts = (
        raw_counts.join(identifiers, "abn")
        .join(known_names, is_known_name, "left")
        .select(
            "bank_code",
            F.col("count").alias("raw_rows"),
            F.when(F.isnotnull("name") & F.isnull("known_name"), F.col("count")).alias(
                "name_drift_rows"
            ),
        )
    )

    count_cols = [
        "mapping_rows",
        "blank_rows",
        "abn_count",
        "shared_abns",
        "raw_rows",
        "name_drift_rows",
    ]
    audit = (
        mapping_counts.unionByName(abn_counts, allowMissingColumns=True)
        .unionByName(unshared_adjustments, allowMissingColumns=True)
        .unionByName(matched_counts, allowMissingColumns=True)
        .groupBy("bank_code")
        .agg(*[F.sum(column).alias(column) for column in count_cols])
        .fillna(0)
    )
    is_valid = (
        (F.col("mapping_rows") == 1)
        & (F.col("blank_rows") == 0)
        & (F.col("shared_abns") == 0)
    )
    return audit.withColumn("status", F.when(is_valid, "PASS").otherwise("FAIL"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add a ``least`` column to each edge, holding the minimum ``neighbour`` of its ``node``.

    The join is salted to handle skew: a generic name or the root of a large lineage can account for a large share
    of all edges. Each window partition holds at most one row per salt bucket.
    """
    salted = edges.withColumn(
        "salt", F.pmod(F.xxhash64("neighbour"), F.lit(LINK_SALTS))
    )
    min_neighbours = (
        salted.groupBy("node", "salt")
        .agg(F.min("neighbour").alias("least"))
        .withColumn("least", F.min("least").over(Window.partitionBy("node")))
    )
    return salted.join(min_neighbours, ["node", "salt"])


def institution_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group identifiers that are transitively connected by shared names into one lineage per business.

    Lineages are connected components, computed by alternating large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The edge count never increases, and the iteration count
    is logarithmic in the length of the longest chain. Each lineage is labelled with its minimum identifier.
    """
    raw = spark.read.schema(RAW_BANK_MONTHLY).parquet(
        f"{data_dir}/raw_bank_monthly.parquet"
    )
    scratch = create_scratch_folder(spark)

    names = raw.select(
        cell_text("abn").alias("abn"), cell_text("institution_name").alias("name")
    ).distinct()
    names.write.parquet(f"{scratch}/names")
    names = (
        spark.read.schema(names.schema)
        .parquet(f"{scratch}/names")
        .filter(F.isnotnull("abn"))
    )

    # Edges always point from the larger identifier to the smaller. Identifiers that share a name link only to the
    # smallest of them, which connects the group without generating all pairs.
    node = F.col("node")
    neighbour = F.col("neighbour")
    min_neighbour = F.col("least")
    name_edges = names.filter(F.isnotnull("name")).select(
        F.col("name").alias("node"), F.col("abn").alias("neighbour")
    )
    edges = _with_min_neighbour(name_edges).select(
        neighbour.alias("node"), min_neighbour.alias("neighbour")
    )
    for step in itertools.count():
        edges.filter(node != neighbour).distinct().write.parquet(
            f"{scratch}/links-{step}"
        )
        edges = spark.read.schema(edges.schema).parquet(f"{scratch}/links-{step}")
        adjacency = edges.union(edges.select(neighbour, node))

        # Converged when every component is a star: any node that points to a smaller one has no other edges.
        degrees = adjacency.groupBy(node).agg(
            F.count("*").alias("links"), F.bool_or(node > neighbour).alias("is_leaf")
        )
        if degrees.filter(F.col("is_leaf") & (F.col("links") > 1)).isEmpty():
            break

        # Large-star: connect each node's larger neighbours to the minimum of the node and its neighbours.
        large_star = _with_min_neighbour(adjacency).filter(neighbour > node)
        large_star = large_star.select(
            neighbour.alias("node"), F.least(min_neighbour, node).alias("neighbour")
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        source_node = F.when(neighbour == min_neighbour, node).otherwise(neighbour)
        edges = _with_min_neighbour(large_star).select(
            source_node.alias("node"), min_neighbour.alias("neighbour")
        )

    members = (
        names.select("abn")
        .distinct()
        .join(edges, F.col("abn") == node, "left")
        .select("abn", F.coalesce(neighbour, "abn").alias("lineage_abn"))
        .withColumn("salt", F.pmod(F.xxhash64("abn"), F.lit(LINK_SALTS)))
    )
    sizes = members.groupBy("lineage_abn", "salt").count()
    sizes = sizes.withColumn(
        "lineage_size", F.sum("count").over(Window.partitionBy("lineage_abn"))
    )
    return members.join(sizes, ["lineage_abn", "salt"]).select(
        "abn", "lineage_abn", "lineage_size"
    )
