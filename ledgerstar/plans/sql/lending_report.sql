WITH points AS (
    SELECT bank_code, report_date, measure, millions / 1000 AS value
    FROM monthly_balances UNPIVOT (millions FOR measure IN (housing_loans, business_loans, household_deposits))
)
SELECT 'card' AS view_name, bank_code, DATE '2026-07-31' AS report_date, measure, value
FROM unnest(['housing_loans', 'business_loans', 'household_deposits']) AS cards(measure)
LEFT JOIN (SELECT * FROM points WHERE bank_code IS NULL AND report_date = DATE '2026-07-31') USING (measure)
UNION ALL
SELECT 'comparison', * FROM points WHERE bank_code IS NOT NULL AND report_date = DATE '2026-07-31'
UNION ALL
SELECT 'trend', * FROM points WHERE bank_code IS NULL AND year(report_date) BETWEEN 2013 AND 2026
