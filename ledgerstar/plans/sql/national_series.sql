-- The series of the national sheets that the model uses.
SELECT 'raw_rates' AS source, unnest(['mm_target', 'mm_interbank', 'mm_bill_3m']) AS series
UNION ALL SELECT 'raw_cpi_monthly', unnest(['index_all', 'yoy_all', 'mom_all'])
UNION ALL SELECT 'raw_cpi_quarterly', unnest(['index_all', 'qoq_all'])
