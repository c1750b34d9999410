WITH cells AS (
    SELECT *, CASE series
            WHEN 'index_all' THEN true
            WHEN 'yoy_all' THEN day >= DATE '2025-04-01'
            WHEN 'mom_all' THEN day >= DATE '2024-05-01'
            WHEN 'qoq_all' THEN day <> DATE '1948-09-01'
        END AS due
    FROM national_cells
)
SELECT source, series, count(row_no) AS rows_checked,
    count(row_no) - count(text) AS missing_count, count(text) - count(number) AS cast_fail_count,
    count(*) FILTER (number < 0) AS negative_count, count(*) FILTER (number = 0) AS zero_count,
    if(source = 'raw_rates', NULL, count(day) FILTER (due <> (text IS NOT NULL))) AS pattern_breaks
FROM national_series LEFT JOIN cells USING (source, series)
GROUP BY source, series
