SELECT bank_code, report_date,
    housing_loans / nullif(loans, 0) AS housing_share,
    business_loans / nullif(loans, 0) AS business_share,
    (housing_loans + business_loans) / nullif(loans, 0) AS covered_share,
    (loans - housing_loans - business_loans) / nullif(loans, 0) AS other_share,
    household_deposits / nullif(deposits, 0) AS household_deposit_share
FROM monthly_balances
