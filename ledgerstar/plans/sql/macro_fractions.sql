-- The four macro measures as rows of fractions, nulls included.
SELECT report_date, replace(series, '_pct', '') AS measure, per_cent / 100 AS value
FROM fact_macro_monthly UNPIVOT INCLUDE NULLS (per_cent FOR series IN (
    cash_rate_target_pct, interbank_cash_rate_pct, bank_bill_3m_pct, cpi_yoy_pct))
