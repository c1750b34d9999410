SELECT selection_id, report_date, count(*) AS bank_count,
    (sum(assets_million) * 0.001)::DECIMAL(30, 7) AS total_assets,
    (sum(loans_million) * 0.001)::DECIMAL(30, 7) AS total_loans,
    (sum(deposits_million) * 0.001)::DECIMAL(30, 7) AS total_deposits
FROM selected_banks JOIN fact_bank_monthly USING (bank_code)
WHERE year(report_date) BETWEEN 2013 AND 2026
GROUP BY ALL
