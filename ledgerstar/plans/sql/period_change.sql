WITH amounts AS (
    SELECT bank_code, report_date, metric, amount, year(report_date) * 12 + month(report_date) AS month_no
    FROM monthly_balances UNPIVOT (amount FOR metric IN (assets, loans, deposits))
)
SELECT n.bank_code, n.report_date, n.metric, n.amount::DECIMAL(30, 4) AS amount_million,
    (n.amount - m.amount)::DECIMAL(30, 4) AS month_change_million,
    100 * month_change_million / nullif(m.amount, 0) AS month_change_pct,
    (n.amount - y.amount)::DECIMAL(30, 4) AS year_change_million,
    100 * year_change_million / nullif(y.amount, 0) AS year_change_pct
FROM amounts n
LEFT JOIN amounts m ON m.bank_code IS NOT DISTINCT FROM n.bank_code AND m.metric = n.metric
    AND m.month_no = n.month_no - 1
LEFT JOIN amounts y ON y.bank_code IS NOT DISTINCT FROM n.bank_code AND y.metric = n.metric
    AND y.month_no = n.month_no - 12
