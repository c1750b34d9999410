WITH joined AS (
    SELECT report_date, r.report_date AS rate_date, c.report_date AS price_date, cpi_index, cpi_qoq_pct,
        list_count([*COLUMNS('_mean_pct$')]) AS means,
        row_number() OVER (PARTITION BY bank_code, report_date) AS copy_no
    FROM stage_bank_quarterly
    LEFT JOIN quarterly_rate_means r USING (report_date)
    LEFT JOIN stage_cpi_quarterly c USING (report_date)
), counts AS (
    SELECT count(DISTINCT report_date) AS required_quarters,
        (SELECT count(*) FROM stage_bank_quarterly) AS bank_rows_before,
        count(*) AS bank_rows_after,
        count(DISTINCT report_date) FILTER (means < 3) AS incomplete_rate_quarters,
        count(*) FILTER (copy_no = 2) AS duplicate_joined_keys,
        count(*) - count(rate_date) AS unmatched_rate_rows,
        count(*) FILTER (means < 3) AS missing_rate_value_rows,
        count(*) - count(price_date) AS unmatched_cpi_rows,
        count(*) - count(cpi_index) AS cpi_index_unavailable_rows,
        count(*) - count(cpi_qoq_pct) AS cpi_qoq_unavailable_rows
    FROM joined
)
SELECT *, CASE
        WHEN check_name IN ('required_quarters', 'bank_rows_before') THEN 'INFO'
        WHEN actual_count = if(check_name = 'bank_rows_after', (SELECT bank_rows_before FROM counts), 0) THEN 'PASS'
        ELSE 'FAIL'
    END AS status
FROM counts UNPIVOT (actual_count FOR check_name IN (COLUMNS(*)))
