WITH sent AS (
    SELECT * FROM bank_deliveries WHERE qualifies
    QUALIFY row_number() OVER (PARTITION BY table_name, bank_code, report_date, loaded_at ORDER BY row_id DESC) = 1
), followed AS (
    SELECT *, lag(content) OVER (PARTITION BY table_name, bank_code, report_date ORDER BY loaded_at) AS earlier
    FROM sent
), compared AS (
    SELECT *, list_sort([
        name FOR name IN map_keys(content) IF earlier IS NOT NULL AND content[name] IS DISTINCT FROM earlier[name]
    ]) AS changed
    FROM followed
)
SELECT table_name, bank_code, report_date, (row_number() OVER in_time)::INTEGER AS version_no, row_id,
    loaded_at AS valid_from, lead(loaded_at) OVER in_time AS valid_to,
    coalesce(array_to_string(changed, ','), '') AS changed_columns
FROM compared
WHERE earlier IS NULL OR len(changed) > 0
WINDOW in_time AS (PARTITION BY table_name, bank_code, report_date ORDER BY loaded_at)
