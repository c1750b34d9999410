SELECT 'card' AS view_name, NULL::VARCHAR AS bank_code, DATE '2026-03-31' AS report_date,
    unnest(['cet1_capital', 'risk_weighted_assets']) AS measure,
    unnest([sum(cet1_capital_million) / 1000, sum(rwa_million) / 1000]) AS value
FROM fact_bank_quarterly
WHERE fact_bank_quarterly.report_date = DATE '2026-03-31'
UNION ALL
SELECT 'comparison', * FROM published_ratios WHERE value IS NOT NULL AND report_date = DATE '2026-03-31'
UNION ALL
SELECT 'trend', * FROM published_ratios WHERE value IS NOT NULL AND year(report_date) BETWEEN 2013 AND 2026
