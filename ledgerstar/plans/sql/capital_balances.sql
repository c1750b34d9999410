SELECT selection_id, report_date,
    (sum(cet1_capital_million) * 0.001)::DECIMAL(30, 7) AS cet1_capital,
    (sum(rwa_million) * 0.001)::DECIMAL(30, 7) AS risk_weighted_assets
FROM report_selections LEFT JOIN closing_quarterly_facts USING (selection_id)
GROUP BY ALL
