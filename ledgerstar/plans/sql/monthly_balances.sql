-- The six balances per bank and month, and with a null bank code those of all banks together.
SELECT bank_code, report_date, sum(assets_million) AS assets, sum(loans_million) AS loans,
    sum(deposits_million) AS deposits, sum(owner_occupied_loans_million + investment_loans_million) AS housing_loans,
    sum(business_loans_million) AS business_loans, sum(household_deposits_million) AS household_deposits
FROM fact_bank_monthly
GROUP BY report_date, ROLLUP (bank_code)
