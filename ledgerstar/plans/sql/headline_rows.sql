-- The data rows of the category sheets with the all-items figure of each metric.
WITH headline_columns AS (
    SELECT workbook, sheet, metric, min(column_no) AS column_no
    FROM series_catalog
    WHERE category_name = 'All items'
    GROUP BY ALL
), figures AS (
    SELECT workbook, sheet, row_no, day, metric, trim(cells[column_no], ' ' || chr(160)) AS text,
        try_cast(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(18, 6)) AS number
    FROM detail_rows LEFT JOIN headline_columns USING (workbook, sheet)
)
SELECT workbook, sheet, row_no, day,
    max(number) FILTER (metric = 'cpi_index') AS cpi_index,
    max(number) FILTER (metric = 'cpi_qoq_pct') AS cpi_qoq_pct,
    max(number) FILTER (metric = 'cpi_contribution_index_points') AS cpi_contribution_index_points
FROM figures
GROUP BY ALL
