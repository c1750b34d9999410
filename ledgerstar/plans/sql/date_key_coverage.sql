WITH scopes AS (
    SELECT unnest(['bank_monthly', 'bank_quarterly', 'macro_monthly', 'macro_quarterly', 'quarterly_rate_inputs'])
        AS scope_name
), required AS (
    SELECT 'bank_monthly' AS scope_name, report_date FROM stage_bank_monthly
    UNION ALL SELECT 'bank_quarterly', report_date FROM stage_bank_quarterly
    UNION ALL SELECT DISTINCT 'macro_monthly', report_date FROM stage_bank_monthly
    UNION ALL SELECT DISTINCT 'macro_quarterly', report_date FROM stage_bank_quarterly
    UNION ALL SELECT 'quarterly_rate_inputs', last_day(make_date(year(day), quarter(day) * 3 - unnest([2, 1, 0]), 1))
        FROM (SELECT DISTINCT report_date AS day FROM stage_bank_quarterly)
)
SELECT scope_name, count(r.scope_name) AS required_rows, count(calendar_date) AS matched_rows,
    required_rows - matched_rows AS unmatched_rows,
    count(*) FILTER (NOT if(ends_with(scope_name, 'quarterly'), is_quarter_end, is_month_end)) AS wrong_period_flags,
    if(required_rows > 0 AND unmatched_rows + wrong_period_flags = 0, 'PASS', 'FAIL') AS status
FROM scopes LEFT JOIN required r USING (scope_name) LEFT JOIN dim_date ON calendar_date = report_date
GROUP BY scope_name
