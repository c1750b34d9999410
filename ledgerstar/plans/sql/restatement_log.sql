-- Every cell of the last version before 2026 beside the same cell of the current version.
WITH numbered AS (
    SELECT DISTINCT v.*, content FROM fact_version_history v JOIN bank_deliveries USING (table_name, bank_code, row_id)
), earlier AS (
    SELECT * FROM numbered WHERE epoch(valid_from) < epoch(DATE '2026-01-01')
    QUALIFY row_number() OVER (PARTITION BY table_name, bank_code, report_date ORDER BY version_no DESC) = 1
), files AS (
    SELECT 'fact_bank_monthly' AS table_name, row_id, source_file FROM raw_bank_monthly
    UNION ALL
    SELECT 'fact_bank_quarterly', row_id, source_file FROM raw_bank_quarterly
), cells AS (
    SELECT table_name, bank_code, report_date, unnest(map_keys(n.content)) AS column_name,
        unnest(map_values(o.content)) AS old_value, unnest(map_values(n.content)) AS new_value,
        n.version_no - o.version_no AS restatements, n.row_id, n.valid_from AS loaded_at
    FROM numbered n JOIN earlier o USING (table_name, bank_code, report_date)
    WHERE n.valid_to IS NULL
)
SELECT table_name, bank_code, report_date, column_name, old_value, new_value,
    (try_cast(new_value AS DECIMAL(22, 6)) - try_cast(old_value AS DECIMAL(22, 6)))::DECIMAL(23, 6) AS change,
    restatements, source_file, loaded_at
FROM cells JOIN files USING (table_name, row_id)
WHERE old_value IS DISTINCT FROM new_value
