WITH pairs AS (
    SELECT p.day AS published, c.day AS own, row_number() OVER (PARTITION BY bank_code, p.day) AS copy_no
    FROM mapped_pairs p JOIN bank_cells c USING (source, row_id)
    WHERE column_name = 'entity_quarter_end'
), counts AS (
    SELECT count(*) - count(published) AS invalid_period_dates,
        count(*) - count(own) AS invalid_entity_dates,
        count(*) FILTER (quarter(published) = quarter(published + 1)) AS period_not_quarter_end,
        count(*) FILTER (quarter(own) = quarter(own + 1)) AS entity_not_quarter_end,
        count(*) FILTER (published <> own) AS period_entity_mismatch,
        count(*) FILTER (copy_no = 2) AS duplicate_bank_period_groups
    FROM pairs
)
SELECT * FROM counts UNPIVOT (issue_count FOR check_name IN (COLUMNS(*)))
