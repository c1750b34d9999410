-- The rows of both bank panels with their trimmed identifier and their period as a date.
WITH panels AS (
    SELECT 'monthly' AS source, row_id, source_file, loaded_at, abn, institution_name FROM raw_bank_monthly
    UNION ALL
    SELECT 'quarterly', row_id, source_file, loaded_at, abn, institution_name FROM raw_bank_quarterly
)
SELECT p.* REPLACE (nullif(trim(abn, ' ' || chr(160)), '') AS abn), c.day
FROM panels p JOIN bank_cells c USING (source, row_id)
WHERE c.column_name = 'period'
