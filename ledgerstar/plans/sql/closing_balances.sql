SELECT selection_id, report_date,
    (sum(assets_million) * 0.001)::DECIMAL(30, 7) AS total_assets,
    (sum(loans_million) * 0.001)::DECIMAL(30, 7) AS total_loans,
    (sum(deposits_million) * 0.001)::DECIMAL(30, 7) AS total_deposits,
    (sum(owner_occupied_loans_million + investment_loans_million) * 0.001)::DECIMAL(30, 7) AS housing_loans,
    (sum(business_loans_million) * 0.001)::DECIMAL(30, 7) AS business_loans,
    (sum(household_deposits_million) * 0.001)::DECIMAL(30, 7) AS household_deposits,
    sum(loans_million) / nullif(sum(deposits_million), 0) AS loan_to_deposit
FROM report_selections
LEFT JOIN (SELECT * FROM closing_monthly_facts WHERE snapshot = 'current') USING (selection_id)
GROUP BY ALL
