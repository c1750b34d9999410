WITH changes AS (
    SELECT * FROM price_detail_mart WHERE metric = 'cpi_qoq_pct'
), headline_series AS (
    SELECT workbook, arg_min(series_id, column_no) AS series_id
    FROM series_catalog
    WHERE sheet = 'Data1' AND metric = 'cpi_qoq_pct' AND category_name = 'All items'
    GROUP BY ALL
), headlines AS (
    SELECT workbook, report_date, metric_value AS headline FROM changes JOIN headline_series USING (workbook, series_id)
)
SELECT workbook, series_id, report_date, category_name, metric_value AS qoq_pct,
    (rank() OVER (PARTITION BY workbook, report_date ORDER BY metric_value DESC))::INT AS change_rank,
    count(*) OVER (PARTITION BY workbook, report_date) AS series_count,
    headline AS headline_qoq_pct, (metric_value::DECIMAL(19, 6) - headline)::DECIMAL(19, 6) AS gap_points
FROM changes LEFT JOIN headlines USING (workbook, report_date)
WHERE metric_value IS NOT NULL AND category_name IS DISTINCT FROM 'All items'
