-- The key of every row of the six model tables, with a placeholder for a part that a table's key lacks.
SELECT 'dim_bank' AS table_name, bank_code, DATE '1899-12-30' AS day FROM bank_mapping
UNION ALL SELECT 'dim_date', '', calendar_date FROM dim_date
UNION ALL SELECT 'fact_bank_monthly', bank_code, report_date FROM fact_bank_monthly
UNION ALL SELECT 'fact_bank_quarterly', bank_code, report_date FROM fact_bank_quarterly
UNION ALL SELECT 'fact_macro_monthly', '', report_date FROM fact_macro_monthly
UNION ALL SELECT 'fact_macro_quarterly', '', report_date FROM fact_macro_quarterly
