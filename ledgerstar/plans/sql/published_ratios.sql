-- The three reported ratios of the quarterly fact as rows, nulls included.
SELECT bank_code, report_date, measure, value
FROM fact_bank_quarterly UNPIVOT INCLUDE NULLS (value FOR measure IN (cet1_ratio, lcr_ratio, nsfr_ratio))
