SELECT selection_id, report_date, cash_rate_target_pct / 100 AS cash_rate_target,
    interbank_cash_rate_pct / 100 AS interbank_cash_rate, bank_bill_3m_pct / 100 AS bank_bill_3m,
    cpi_yoy_pct / 100 AS cpi_yoy
FROM report_selections
LEFT JOIN (SELECT * FROM selected_dates JOIN fact_macro_monthly USING (report_date)) USING (selection_id)
QUALIFY row_number() OVER (PARTITION BY selection_id ORDER BY report_date DESC) = 1
