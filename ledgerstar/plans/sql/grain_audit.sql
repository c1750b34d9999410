WITH spans(input_name, span_start, span_end, months) AS (
    VALUES ('stage_bank_monthly', DATE '2019-03-31', DATE '2026-07-31', 1),
        ('stage_bank_quarterly', DATE '2013-03-31', DATE '2026-03-31', 3),
        ('stage_rates', DATE '1969-06-30', DATE '2026-08-31', 1),
        ('stage_cpi_monthly', DATE '2024-04-30', DATE '2026-07-31', 1),
        ('stage_cpi_quarterly', DATE '1948-09-30', DATE '2026-06-30', 3),
        ('stage_cpi_detail', DATE '1948-09-30', DATE '2026-06-30', 3)
), expected AS (
    SELECT input_name, months, list(day ORDER BY day) AS period_ends
    FROM (SELECT *, span_start + unnest(range(span_end - span_start + 1))::INT AS day FROM spans)
    WHERE day(day + 1) = 1 AND month(day) % months = 0
    GROUP BY ALL
), staged AS (
    SELECT 'stage_bank_monthly' AS input_name, report_date, bank_code, '' AS workbook FROM stage_bank_monthly
    UNION ALL SELECT 'stage_bank_quarterly', report_date, bank_code, '' FROM stage_bank_quarterly
    UNION ALL SELECT 'stage_rates', report_date, 'none', '' FROM stage_rates
    UNION ALL SELECT 'stage_cpi_monthly', report_date, 'none', '' FROM stage_cpi_monthly
    UNION ALL SELECT 'stage_cpi_quarterly', report_date, 'none', '' FROM stage_cpi_quarterly
    UNION ALL SELECT 'stage_cpi_detail', report_date, series_id, workbook FROM stage_cpi_detail
), counts AS (
    SELECT input_name, count(copy_no) AS row_count, count(DISTINCT report_date) AS period_count,
        min(report_date) AS first_date, max(report_date) AS last_date,
        count(*) FILTER (copy_no = 2) AS duplicate_key_groups,
        row_count - count(*) FILTER (
            trim(bank_code, ' ' || chr(160)) <> '' AND day(report_date + 1) = 1 AND month(report_date) % months = 0
        ) AS invalid_key_rows,
        list_sort(list(DISTINCT report_date)) AS dates
    FROM spans LEFT JOIN (
        SELECT *, row_number() OVER (PARTITION BY input_name, report_date, bank_code, workbook) AS copy_no FROM staged
    ) USING (input_name)
    GROUP BY input_name
)
SELECT counts.* EXCLUDE (dates),
    if(duplicate_key_groups + invalid_key_rows = 0 AND dates = period_ends, 'PASS', 'FAIL') AS status
FROM counts JOIN expected USING (input_name)
