WITH expected AS (
    SELECT bank_code, calendar_date AS report_date, dense_rank() OVER (ORDER BY calendar_date) AS month_no
    FROM (SELECT DISTINCT bank_code FROM bank_mapping WHERE bank_code IS NOT NULL)
    JOIN dim_date ON is_month_end AND year_month BETWEEN '2019-03' AND '2026-07'
), absent AS (
    SELECT *, month_no - row_number() OVER (PARTITION BY bank_code ORDER BY month_no) AS run
    FROM expected ANTI JOIN fact_bank_monthly USING (bank_code, report_date)
)
SELECT bank_code, min(report_date) AS gap_start, max(report_date) AS gap_end, count(*)::INT AS months,
    CASE
        WHEN count(*) = 89 THEN 'ALL'
        WHEN min(month_no) = 1 THEN 'LEADING'
        WHEN max(month_no) = 89 THEN 'TRAILING'
        ELSE 'INTERIOR'
    END AS gap_kind
FROM absent
GROUP BY bank_code, run
