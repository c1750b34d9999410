WITH facts AS (
    SELECT 'fact_bank_monthly' AS table_name, bank_code, report_date, 89 AS periods,
        report_date BETWEEN DATE '2019-03-31' AND DATE '2026-07-31' AS expected
    FROM fact_bank_monthly
    UNION ALL
    SELECT 'fact_bank_quarterly', bank_code, report_date, 53,
        report_date BETWEEN DATE '2013-03-31' AND DATE '2026-03-31'
    FROM fact_bank_quarterly
)
SELECT table_name, bank_code, count(*) AS row_count, min(report_date) AS first_date, max(report_date) AS last_date,
    periods - count(DISTINCT report_date) FILTER (expected) AS missing_periods,
    count(DISTINCT report_date) FILTER (NOT expected) AS unexpected_periods,
    if(missing_periods + unexpected_periods = 0, 'PASS', 'FAIL') AS status
FROM facts
GROUP BY table_name, bank_code, periods
