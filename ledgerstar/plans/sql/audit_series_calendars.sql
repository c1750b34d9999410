WITH dates AS (
    SELECT source, row_no, day,
        if(source = 'raw_cpi_quarterly', year(day) * 4 + quarter(day), year(day) * 12 + month(day)) AS period_no,
        CASE source
            WHEN 'raw_rates' THEN day(day + 1) = 1
            WHEN 'raw_cpi_monthly' THEN day(day) = 1
            ELSE day(day) = 1 AND month(day) % 3 = 0
        END AS on_label,
        count(*) OVER (PARTITION BY source, period_no) AS period_rows
    FROM (SELECT DISTINCT source, row_no, day FROM national_cells)
)
SELECT source, count(row_no) AS row_count, count(row_no) - count(day) AS invalid_dates,
    min(day) AS first_date, max(day) AS last_date, count(DISTINCT period_no) AS period_count,
    count(*) FILTER (NOT on_label) AS bad_label_rows,
    count(DISTINCT period_no) FILTER (period_rows > 1) AS duplicate_periods,
    coalesce(max(period_no) - min(period_no) + 1 - period_count, if(source = 'raw_cpi_quarterly', 1, NULL))
        AS missing_periods
FROM (VALUES ('raw_rates'), ('raw_cpi_monthly'), ('raw_cpi_quarterly')) AS sheets(source) LEFT JOIN dates USING (source)
GROUP BY source
