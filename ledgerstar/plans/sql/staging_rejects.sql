SELECT source, row_id, column_name, raw_value,
    CASE
        WHEN is_date THEN if(day IS NULL, 'INVALID_DATE', NULL)
        WHEN text IS NULL THEN if(source = 'monthly', 'EMPTY_AMOUNT', NULL)
        WHEN if(ends_with(column_name, '_ratio'), ratio IS NULL, amount IS NULL) THEN 'BAD_NUMBER'
    END AS reason
FROM bank_cells SEMI JOIN mapped_pairs USING (source, row_id)
WHERE raw_value IS NOT NULL AND reason IS NOT NULL
