WITH facts AS (
    SELECT replace(table_name, 'fact_bank_', '') AS scope_name, bank_code, day, row_number() OVER () AS row_no
    FROM model_keys
    WHERE starts_with(table_name, 'fact_bank_')
), joined AS (
    SELECT scope_name, row_no, b.bank_code IS NULL OR calendar_date IS NULL OR m.day IS NULL AS unmatched,
        row_number() OVER (PARTITION BY scope_name, f.bank_code, f.day) AS copy_no
    FROM facts f
    LEFT JOIN bank_mapping b ON b.bank_code = f.bank_code
    LEFT JOIN dim_date ON calendar_date = f.day
    LEFT JOIN model_keys m ON m.table_name = 'fact_macro_' || scope_name AND m.day = f.day
)
SELECT scope_name, count(DISTINCT row_no) AS bank_rows, count(row_no) AS joined_rows,
    count(*) FILTER (unmatched) AS unmatched_rows, count(*) FILTER (copy_no = 2) AS duplicate_joined_keys,
    if(bank_rows > 0 AND bank_rows = joined_rows AND unmatched_rows + duplicate_joined_keys = 0, 'PASS', 'FAIL')
        AS status
FROM (VALUES ('monthly'), ('quarterly')) AS scopes(scope_name) LEFT JOIN joined USING (scope_name)
GROUP BY scope_name
