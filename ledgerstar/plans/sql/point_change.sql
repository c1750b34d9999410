WITH points AS (
    SELECT bank_code, report_date, 'loan_to_deposit' AS measure, loans / nullif(deposits, 0) AS value, 1 AS months
    FROM monthly_balances
    UNION ALL SELECT NULL, *, 1 FROM macro_fractions
    UNION ALL SELECT *, 3 FROM published_ratios
)
SELECT n.measure, n.bank_code, n.report_date, n.value, o.value AS prior_value,
    100 * (n.value - o.value) AS change_points
FROM points n
LEFT JOIN points o ON o.measure = n.measure AND o.bank_code IS NOT DISTINCT FROM n.bank_code
    AND o.report_date = last_day(n.report_date - to_months(n.months))
