WITH faults AS (
    SELECT source, row_id, bool_or(is_date AND day IS NULL) AS invalid_date,
        bool_or(NOT is_date AND text IS NOT NULL
            AND if(ends_with(column_name, '_ratio'), ratio IS NULL, amount IS NULL))
            AS bad_number
    FROM bank_cells
    GROUP BY ALL
), judged AS (
    SELECT *, make_timestamp(epoch_us(loaded_at))::DATE AS load_date,
        EXISTS (SELECT 1 FROM trimmed_mapping m WHERE m.abn = r.abn) AS mapped
    FROM bank_rows r JOIN faults USING (source, row_id)
    WHERE source = 'quarterly'
)
SELECT load_date, count(*) AS row_count, count(*) FILTER (NOT mapped) AS unmapped_rows,
    count(*) FILTER (invalid_date) AS invalid_date_rows, count(*) FILTER (bad_number) AS bad_number_rows,
    count(*) FILTER (day < load_date - 90) AS late_rows
FROM judged
GROUP BY ALL
