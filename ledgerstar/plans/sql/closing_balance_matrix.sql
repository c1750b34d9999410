WITH levels AS (
    SELECT *, unnest(['BANK_YEAR', 'BANK', 'YEAR', 'TOTAL']) AS level_name
    FROM fact_bank_monthly
    WHERE year(report_date) BETWEEN 2013 AND 2026
), closing AS (
    SELECT *, if(contains(level_name, 'BANK'), bank_code, NULL) AS bank,
        if(contains(level_name, 'YEAR'), year(report_date), NULL)::INT AS calendar_year
    FROM levels
    QUALIFY report_date = max(report_date) OVER (PARTITION BY level_name, bank, calendar_year)
)
SELECT level_name, bank AS bank_code, calendar_year, report_date, count(*) AS bank_count,
    (sum(assets_million) * 0.001)::DECIMAL(30, 7) AS total_assets,
    (sum(loans_million) * 0.001)::DECIMAL(30, 7) AS total_loans,
    (sum(deposits_million) * 0.001)::DECIMAL(30, 7) AS total_deposits,
    sum(loans_million) / nullif(sum(deposits_million), 0) AS loan_to_deposit
FROM closing
GROUP BY ALL
