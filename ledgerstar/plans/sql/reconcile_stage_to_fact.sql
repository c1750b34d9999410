WITH sources AS (
    SELECT 'fact_bank_monthly' AS table_name, t::VARCHAR AS content
    FROM (SELECT * EXCLUDE (row_id, bank_abn, bank_name) FROM stage_bank_monthly) t
    UNION ALL SELECT 'fact_bank_quarterly', t::VARCHAR
    FROM (SELECT * EXCLUDE (row_id, bank_abn, bank_name) FROM stage_bank_quarterly) t
    UNION ALL SELECT 'fact_macro_monthly', t::VARCHAR FROM macro_monthly_join t
    UNION ALL SELECT 'fact_macro_quarterly', t::VARCHAR FROM macro_quarterly_join t
), facts AS (
    SELECT 'fact_bank_monthly' AS table_name, t::VARCHAR AS content FROM fact_bank_monthly t
    UNION ALL SELECT 'fact_bank_quarterly', t::VARCHAR FROM fact_bank_quarterly t
    UNION ALL SELECT 'fact_macro_monthly', t::VARCHAR FROM fact_macro_monthly t
    UNION ALL SELECT 'fact_macro_quarterly', t::VARCHAR FROM fact_macro_quarterly t
), counts AS (
    SELECT name AS table_name,
        (SELECT count(*) FROM sources WHERE table_name = name) AS source_rows,
        (SELECT count(*) FROM facts WHERE table_name = name) AS fact_rows,
        (SELECT count(*) FROM (FROM sources EXCEPT ALL FROM facts) WHERE table_name = name) AS only_in_source,
        (SELECT count(*) FROM (FROM facts EXCEPT ALL FROM sources) WHERE table_name = name) AS only_in_fact
    FROM unnest(['fact_bank_monthly', 'fact_bank_quarterly', 'fact_macro_monthly', 'fact_macro_quarterly']) AS t(name)
)
SELECT *, if(only_in_source + only_in_fact = 0, 'PASS', 'FAIL') AS status FROM counts
