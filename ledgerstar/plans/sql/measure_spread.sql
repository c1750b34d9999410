SELECT report_date, (loans * 0.001)::DECIMAL(30, 7) AS total_loans,
    (deposits * 0.001)::DECIMAL(30, 7) AS total_deposits,
    (total_loans - total_deposits)::DECIMAL(30, 7) AS loans_less_deposits,
    ((bank_bill_3m_pct::DECIMAL(30, 6) - cash_rate_target_pct) * 100)::DECIMAL(20, 4) AS bill_spread_bp
FROM monthly_balances LEFT JOIN fact_macro_monthly USING (report_date)
WHERE bank_code IS NULL
