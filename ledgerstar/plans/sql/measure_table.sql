WITH months AS (
    SELECT n.bank_code, year_quarter, n.report_date AS month_end,
        (n.assets * 0.001)::DECIMAL(30, 7) AS total_assets,
        (n.loans * 0.001)::DECIMAL(30, 7) AS total_loans,
        (n.deposits * 0.001)::DECIMAL(30, 7) AS total_deposits,
        n.loans / nullif(n.deposits, 0) AS loan_to_deposit,
        (n.assets - o.assets) / nullif(o.assets, 0) AS assets_yoy,
        (n.housing_loans * 0.001)::DECIMAL(30, 7) AS housing_loans,
        (n.business_loans * 0.001)::DECIMAL(30, 7) AS business_loans,
        (n.household_deposits * 0.001)::DECIMAL(30, 7) AS household_deposits
    FROM monthly_balances n
    LEFT JOIN dim_date ON calendar_date = n.report_date
    LEFT JOIN monthly_balances o ON o.bank_code = n.bank_code AND year(o.report_date) BETWEEN 2013 AND 2026
        AND o.report_date = last_day(n.report_date - INTERVAL 1 YEAR)
    WHERE n.bank_code IS NOT NULL
    QUALIFY n.report_date = max(n.report_date) OVER (PARTITION BY n.bank_code, year_quarter)
), quarters AS (
    SELECT bank_code, year_quarter, report_date AS quarter_end,
        (cet1_capital_million * 0.001)::DECIMAL(30, 7) AS cet1_capital,
        (rwa_million * 0.001)::DECIMAL(30, 7) AS risk_weighted_assets,
        cet1_ratio, lcr_ratio, nsfr_ratio
    FROM fact_bank_quarterly LEFT JOIN dim_date ON calendar_date = report_date
    QUALIFY report_date = max(report_date) OVER (PARTITION BY bank_code, year_quarter)
), economy AS (
    SELECT year_quarter, cash_rate_target_pct / 100 AS cash_rate_target,
        interbank_cash_rate_pct / 100 AS interbank_cash_rate, bank_bill_3m_pct / 100 AS bank_bill_3m,
        cpi_yoy_pct / 100 AS cpi_yoy
    FROM fact_macro_monthly LEFT JOIN dim_date ON calendar_date = report_date
    QUALIFY report_date = max(report_date) OVER (PARTITION BY year_quarter)
)
SELECT coalesce(m.bank_code, q.bank_code) AS bank_code, coalesce(m.year_quarter, q.year_quarter) AS year_quarter,
    m.* EXCLUDE (bank_code, year_quarter), e.* EXCLUDE (year_quarter), q.* EXCLUDE (bank_code, year_quarter)
FROM months m
FULL JOIN quarters q ON q.bank_code = m.bank_code AND q.year_quarter IS NOT DISTINCT FROM m.year_quarter
LEFT JOIN economy e ON e.year_quarter IS NOT DISTINCT FROM coalesce(m.year_quarter, q.year_quarter)
