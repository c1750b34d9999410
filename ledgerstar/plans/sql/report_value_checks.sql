WITH balances AS (
    SELECT selection_id, snapshot, sum(loans_million) / 1000 AS total_loans,
        sum(deposits_million) / 1000 AS total_deposits,
        (sum(owner_occupied_loans_million) + sum(investment_loans_million)) / 1000 AS housing_loans,
        sum(business_loans_million) / 1000 AS business_loans,
        sum(household_deposits_million) / 1000 AS household_deposits
    FROM closing_monthly_facts
    GROUP BY ALL
), capital AS (
    SELECT selection_id, snapshot, sum(cet1_capital_million) / 1000 AS cet1_capital,
        sum(rwa_million) / 1000 AS risk_weighted_assets,
        max(if(banks = 1, cet1_ratio, NULL))::DOUBLE AS cet1_ratio,
        max(if(banks = 1, lcr_ratio, NULL))::DOUBLE AS lcr_ratio,
        max(if(banks = 1, nsfr_ratio, NULL))::DOUBLE AS nsfr_ratio
    FROM (SELECT *, count(*) OVER (PARTITION BY selection_id) AS banks FROM selected_banks)
    JOIN quarterly_snapshots USING (bank_code)
    JOIN selected_dates USING (selection_id, report_date)
    GROUP BY selection_id, snapshot, report_date
    QUALIFY report_date = max(report_date) OVER (PARTITION BY selection_id, snapshot)
), economy AS (
    SELECT selection_id, snapshot, cash_rate_target_pct / 100 AS cash_rate_target,
        interbank_cash_rate_pct / 100 AS interbank_cash_rate, bank_bill_3m_pct / 100 AS bank_bill_3m,
        cpi_yoy_pct / 100 AS cpi_yoy
    FROM fact_macro_monthly
    JOIN (SELECT DISTINCT snapshot, report_date FROM monthly_snapshots) USING (report_date)
    JOIN selected_dates USING (report_date)
    QUALIFY report_date = max(report_date) OVER (PARTITION BY selection_id, snapshot)
), measured AS (
    SELECT *
    FROM (SELECT selection_id, unnest(['current', 'pinned']) AS snapshot FROM report_selections)
    LEFT JOIN balances USING (selection_id, snapshot)
    LEFT JOIN capital USING (selection_id, snapshot)
    LEFT JOIN economy USING (selection_id, snapshot)
)
SELECT selection_id, measure,
    max(value) FILTER (snapshot = 'current') AS actual_value,
    max(value) FILTER (snapshot = 'pinned') AS expected_value,
    CASE
        WHEN actual_value IS NULL AND expected_value IS NULL THEN 'PASS'
        WHEN abs(actual_value - expected_value)
            < if(regexp_matches(measure, '(loans|deposits|capital|assets)$'), 1e-8, 1e-10) THEN 'PASS'
        ELSE 'FAIL'
    END AS status
FROM measured UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (selection_id, snapshot))))
GROUP BY selection_id, measure
