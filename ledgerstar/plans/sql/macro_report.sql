SELECT 'card' AS view_name, DATE '2026-07-31' AS report_date, measure, value
FROM unnest(['cash_rate_target', 'interbank_cash_rate', 'bank_bill_3m', 'cpi_yoy']) AS cards(measure)
LEFT JOIN (SELECT * FROM macro_fractions WHERE report_date = DATE '2026-07-31') USING (measure)
UNION ALL
SELECT 'trend', * FROM macro_fractions WHERE value IS NOT NULL AND year(report_date) BETWEEN 2013 AND 2026
