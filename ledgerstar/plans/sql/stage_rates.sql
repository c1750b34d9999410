SELECT day AS report_date,
    numbers['mm_target'] AS cash_rate_target_pct,
    numbers['mm_interbank'] AS interbank_cash_rate_pct,
    numbers['mm_bill_3m'] AS bank_bill_3m_pct
FROM readable_national_rows
WHERE source = 'raw_rates'
