SELECT report_date, count(*) AS bank_count, sum(COLUMNS('^(assets|loans|deposits)_million'))::DECIMAL(30, 4),
    sum(loans_million) / nullif(sum(deposits_million), 0) AS loan_to_deposit
FROM fact_bank_monthly
GROUP BY report_date
