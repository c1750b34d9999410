WITH quarters AS (
    SELECT DISTINCT year(report_date) AS y, quarter(report_date) * 3 AS m FROM stage_bank_quarterly
), periods AS (
    SELECT DISTINCT 'bank_months' AS scope_name, make_date(year(report_date), month(report_date), 1) AS period
    FROM stage_bank_monthly
    UNION ALL SELECT 'bank_quarters', make_date(y, m, 1) FROM quarters
    UNION ALL SELECT 'bank_quarter_months', make_date(y, unnest([m - 2, m - 1, m]), 1) FROM quarters
), scopes AS (
    SELECT *, unnest(if(source = 'raw_cpi_quarterly', ['bank_quarters'], ['bank_months', 'bank_quarter_months']))
        AS scope_name
    FROM national_series
), cells AS (
    SELECT *, if(source = 'raw_cpi_quarterly', day, make_date(year(day), month(day), 1)) AS period FROM national_cells
)
SELECT scope_name, series, count(DISTINCT period) AS required_periods, count(row_no) AS matched_rows,
    count(number) AS numeric_rows, count(*) FILTER (number = 0) AS zero_rows,
    required_periods - count(DISTINCT period) FILTER (number IS NOT NULL) AS unavailable_periods
FROM scopes LEFT JOIN periods USING (scope_name) LEFT JOIN cells USING (source, series, period)
GROUP BY scope_name, series
