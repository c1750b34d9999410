SELECT 'fact_bank_monthly' AS table_name, count(*) AS row_count, count(DISTINCT bank_code) AS bank_count
FROM fact_bank_monthly
UNION ALL
SELECT 'fact_bank_quarterly', count(*), count(DISTINCT bank_code) FROM fact_bank_quarterly
