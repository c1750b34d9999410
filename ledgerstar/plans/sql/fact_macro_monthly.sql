SELECT *
FROM macro_monthly_join
QUALIFY count(*) OVER (PARTITION BY report_date) = 1
    AND cash_rate_target_pct IS NOT NULL AND interbank_cash_rate_pct IS NOT NULL AND bank_bill_3m_pct IS NOT NULL
