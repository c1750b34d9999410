WITH declarations AS (
    SELECT *,
        row_number() OVER (ORDER BY workbook, sheet, series_id, metric, expected_start, expected_end, expected_count)
        AS declaration_no
    FROM (SELECT DISTINCT * EXCLUDE (series_ids), unnest(series_ids) AS series_id FROM series_register)
    WHERE series_id IS NOT NULL
), by_cells AS (
    SELECT workbook,
        count(column_no) <> 312 AS series_row_count_mismatches,
        count(column_no) = 0 OR count(number) <> expected_count AS series_numeric_count_mismatches,
        min(day) FILTER (number IS NOT NULL) IS DISTINCT FROM expected_start AS series_first_date_mismatches,
        max(day) FILTER (number IS NOT NULL) IS DISTINCT FROM expected_end AS series_last_date_mismatches,
        count(*) FILTER ((day BETWEEN expected_start AND expected_end) = (text IS NULL))
            AS unexpected_null_pattern_cells,
        count(*) FILTER (metric = 'cpi_index' AND number <= 0) AS nonpositive_index_cells,
        count(*) FILTER (metric = 'cpi_contribution_index_points' AND number < 0) AS negative_contribution_cells
    FROM declarations LEFT JOIN detail_cells USING (workbook, sheet, series_id)
    GROUP BY workbook, declaration_no, metric, expected_start, expected_end, expected_count
), by_columns AS (
    SELECT workbook, count(c.column_no) = 0 AS missing_series_columns,
        count(c.column_no) > count(f.column_no) AS series_family_mismatches
    FROM declarations
    LEFT JOIN detail_columns c USING (workbook, sheet, series_id)
    LEFT JOIN column_families f USING (workbook, sheet, column_no, metric)
    GROUP BY workbook, declaration_no
), findings AS (
    SELECT * FROM by_cells
    UNION ALL BY NAME SELECT * FROM by_columns
    UNION ALL BY NAME SELECT workbook, true AS unexpected_series_columns
        FROM detail_columns ANTI JOIN declarations USING (workbook, sheet, series_id)
    UNION ALL BY NAME SELECT workbook FROM raw_cpi_detail
    UNION ALL BY NAME SELECT workbook FROM series_register
), counts AS (
    SELECT workbook, coalesce(sum(COLUMNS(* EXCLUDE (workbook))::BIGINT), 0)::BIGINT FROM findings GROUP BY workbook
)
SELECT * FROM counts UNPIVOT (issue_count FOR check_name IN (COLUMNS(* EXCLUDE (workbook))))
