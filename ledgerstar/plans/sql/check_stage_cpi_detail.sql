WITH cells AS (
    SELECT *, year(report_date) * 4 + quarter(report_date) AS quarter_no,
        row_number() OVER (PARTITION BY workbook, series_id, quarter_no) AS copy_no,
        count(*) OVER series = 312 AND count(DISTINCT quarter_no) OVER series = 312
            AND min(report_date) OVER series = DATE '1948-09-30'
            AND max(report_date) OVER series = DATE '2026-06-30' AS whole_calendar
    FROM stage_cpi_detail
    WINDOW series AS (PARTITION BY workbook, series_id)
), counts AS (
    SELECT workbook,
        count(*) FILTER (copy_no = 2) AS duplicate_series_quarter_keys,
        count(*) - count(report_date) AS missing_key_rows,
        count(*) - count(category_name || metric || unit) AS missing_metadata_rows,
        count(*) FILTER (quarter(report_date) = quarter(report_date + 1)) AS non_quarter_end_rows,
        count(DISTINCT series_id) FILTER (whole_calendar IS NOT TRUE) AS series_calendar_mismatches,
        count(*) FILTER (metric = 'cpi_index' AND metric_value <= 0) AS nonpositive_index_values,
        count(*) FILTER (metric = 'cpi_contribution_index_points' AND metric_value < 0) AS negative_contribution_values,
        count(*) - count(*) FILTER (
            metric = 'cpi_index' AND unit = 'Index Numbers' AND source_sheet = 'Data1'
            OR metric = 'cpi_qoq_pct' AND unit = 'Percent' AND source_sheet IN ('Data1', 'Data2')
            OR metric = 'cpi_contribution_index_points' AND unit = 'Index Points' AND source_sheet = 'Data2'
        ) AS invalid_metric_unit_rows,
        count(*) FILTER (metric = 'cpi_index' AND metric_value IS NULL) AS cpi_index_missing,
        count(*) FILTER (metric = 'cpi_qoq_pct' AND metric_value IS NULL) AS cpi_qoq_missing,
        count(*) FILTER (metric = 'cpi_contribution_index_points' AND metric_value IS NULL) AS cpi_contribution_missing,
        count(*) FILTER (metric = 'cpi_qoq_pct' AND metric_value < 0) AS cpi_qoq_negative,
        count(*) FILTER (metric = 'cpi_qoq_pct' AND metric_value = 0) AS cpi_qoq_zero
    FROM cells
    GROUP BY workbook
)
SELECT *,
    CASE WHEN starts_with(check_name, 'cpi_') THEN 'INFO' WHEN actual_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM counts UNPIVOT (actual_count FOR check_name IN (COLUMNS(* EXCLUDE (workbook))))
