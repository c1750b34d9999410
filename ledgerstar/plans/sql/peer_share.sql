SELECT b.bank_code, report_date,
    b.assets / nullif(t.assets, 0) AS assets_share,
    b.loans / nullif(t.loans, 0) AS loans_share,
    b.deposits / nullif(t.deposits, 0) AS deposits_share,
    b.housing_loans / nullif(t.housing_loans, 0) AS housing_share,
    b.business_loans / nullif(t.business_loans, 0) AS business_share,
    b.household_deposits / nullif(t.household_deposits, 0) AS household_deposits_share
FROM monthly_balances b JOIN monthly_balances t USING (report_date)
WHERE b.bank_code IS NOT NULL AND t.bank_code IS NULL
