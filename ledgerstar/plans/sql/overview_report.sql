WITH measures AS (
    SELECT n.bank_code, n.report_date, n.assets / 1000 AS total_assets, n.loans / 1000 AS total_loans,
        n.deposits / 1000 AS total_deposits, n.loans / nullif(n.deposits, 0) AS loan_to_deposit,
        (n.assets - o.assets) / nullif(o.assets, 0) AS assets_yoy
    FROM monthly_balances n
    LEFT JOIN monthly_balances o ON o.bank_code IS NOT DISTINCT FROM n.bank_code AND o.report_date = DATE '2025-07-31'
), points AS (
    SELECT * FROM measures UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (bank_code, report_date))))
)
SELECT 'card' AS view_name, bank_code, DATE '2026-07-31' AS report_date, measure, value
FROM unnest(['total_assets', 'total_loans', 'total_deposits', 'loan_to_deposit', 'assets_yoy']) AS cards(measure)
LEFT JOIN (SELECT * FROM points WHERE bank_code IS NULL AND report_date = DATE '2026-07-31') USING (measure)
UNION ALL
SELECT 'comparison', * FROM points
WHERE bank_code IS NOT NULL AND report_date = DATE '2026-07-31' AND measure IN ('total_assets', 'assets_yoy')
UNION ALL
SELECT 'trend', * FROM points
WHERE bank_code IS NULL AND year(report_date) BETWEEN 2013 AND 2026 AND starts_with(measure, 'total_')
