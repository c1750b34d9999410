SELECT table_name, count(day) AS row_count,
    count(DISTINCT (bank_code, day)) FILTER (bank_code IS NOT NULL) AS unique_keys,
    count(day) - count(bank_code) AS null_key_rows,
    if(row_count > 0 AND row_count = unique_keys, 'PASS', 'FAIL') AS status
FROM unnest([
    'dim_bank', 'dim_date', 'fact_bank_monthly', 'fact_bank_quarterly', 'fact_macro_monthly', 'fact_macro_quarterly'
]) AS t(table_name)
LEFT JOIN model_keys USING (table_name)
GROUP BY table_name
