WITH detail AS (
    SELECT *, if(day(day) = 1 AND month(day) % 3 = 0, last_day(day), NULL) AS report_date
    FROM headline_rows
    WHERE workbook = 'national' AND sheet = 'Data1'
), counts AS (
    SELECT count(*) AS matched_quarters,
        (SELECT count(*) FROM stage_cpi_quarterly ANTI JOIN detail USING (report_date)) AS rows_missing_in_detail,
        (SELECT count(*) FROM detail ANTI JOIN stage_cpi_quarterly USING (report_date)) AS rows_missing_in_headline,
        count(*) FILTER (d.cpi_index IS DISTINCT FROM h.cpi_index) AS index_mismatch_rows,
        count(*) FILTER (d.cpi_qoq_pct IS DISTINCT FROM h.cpi_qoq_pct) AS qoq_mismatch_rows
    FROM detail d JOIN stage_cpi_quarterly h USING (report_date)
)
SELECT *, if(check_name = 'matched_quarters', 312, 0)::BIGINT AS expected_count,
    if(actual_count = expected_count, 'PASS', 'FAIL') AS status
FROM counts UNPIVOT (actual_count FOR check_name IN (COLUMNS(*)))
