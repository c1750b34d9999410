WITH profiles AS (
    SELECT 'dim_bank' AS table_name, (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) FROM bank_mapping
    UNION ALL BY NAME
    SELECT 'dim_date' AS table_name, (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*))) FROM dim_date
    UNION ALL BY NAME
    SELECT 'fact_bank_monthly' AS table_name, (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*)))
    FROM fact_bank_monthly
    UNION ALL BY NAME
    SELECT 'fact_bank_quarterly' AS table_name, (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*)))
    FROM fact_bank_quarterly
    UNION ALL BY NAME
    SELECT 'fact_macro_monthly' AS table_name, (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*)))
    FROM fact_macro_monthly
    UNION ALL BY NAME
    SELECT 'fact_macro_quarterly' AS table_name, (typeof(min(COLUMNS(*))), count(*), count(COLUMNS(*)))
    FROM fact_macro_quarterly
)
SELECT table_name, column_name,
    CASE profile[1]
        WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DECIMAL(18,6)' THEN 'double' ELSE lower(profile[1])
    END AS data_type,
    profile[2] AS row_count, profile[2] - profile[3] AS null_count, 'PASS' AS status
FROM profiles UNPIVOT (profile FOR column_name IN (COLUMNS(* EXCLUDE (table_name))))
