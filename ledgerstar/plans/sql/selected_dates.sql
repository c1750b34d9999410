-- Each saved selection with every fact date that it selects.
WITH dates AS (
    SELECT *
    FROM (SELECT report_date FROM fact_bank_monthly UNION SELECT report_date FROM fact_bank_quarterly)
    LEFT JOIN dim_date ON calendar_date = report_date
)
SELECT selection_id, report_date
FROM report_selections s
JOIN dates d ON (s.calendar_year IS NULL OR s.calendar_year = d.calendar_year)
    AND (s.year_quarter IS NULL OR s.year_quarter = d.year_quarter)
    AND (s.year_month IS NULL OR s.year_month = d.year_month)
