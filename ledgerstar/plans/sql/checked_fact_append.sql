WITH staged AS (
    SELECT source_file, bank_code, report_date, list_count([*COLUMNS('_million$')]) AS filled,
        row_number() OVER (PARTITION BY bank_code, report_date ORDER BY loaded_at, row_id) AS copy_no
    FROM stage_bank_monthly JOIN raw_bank_monthly USING (row_id)
), counts AS (
    SELECT f.source_file, count(copy_no) AS staged_rows,
        (SELECT count(*) FROM mapped_pairs p WHERE source = 'monthly' AND p.source_file = f.source_file) - staged_rows
            AS unreadable_rows,
        count(copy_no) FILTER (bank_code IS NULL OR report_date IS NULL OR filled < 7) AS null_rows,
        count(*) FILTER (day(report_date + 1) > 1) AS non_month_end_rows,
        count(bank_code) FILTER (report_date IS NOT NULL AND copy_no > 1) AS repeated_key_rows
    FROM (SELECT DISTINCT source_file FROM raw_bank_monthly) f LEFT JOIN staged USING (source_file)
    GROUP BY f.source_file
)
SELECT *,
    if(unreadable_rows + null_rows + non_month_end_rows + repeated_key_rows = 0, 'ACCEPTED', 'REFUSED') AS verdict,
    if(verdict = 'ACCEPTED', staged_rows, 0) AS stored_rows
FROM counts
