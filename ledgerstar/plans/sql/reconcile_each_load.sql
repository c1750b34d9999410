-- What an undamaged model reports: every source row is in its fact, refused or superseded.
WITH loads(load_no, ends_at) AS (
    VALUES (1, epoch(DATE '2026-01-01')), (2, epoch(DATE '2026-05-01')), (3, 'infinity'::DOUBLE)
), so_far AS (
    SELECT * FROM bank_deliveries JOIN loads ON epoch(loaded_at) < ends_at
), dates AS (
    SELECT DISTINCT load_no, table_name, report_date FROM so_far WHERE qualifies
), sources AS (
    SELECT load_no, table_name, bank_code, report_date, qualifies FROM so_far
    UNION ALL
    SELECT load_no, 'fact_macro_monthly', NULL, report_date, report_date IN (SELECT report_date FROM fact_macro_monthly)
    FROM dates JOIN macro_monthly_join USING (report_date) WHERE table_name = 'fact_bank_monthly'
    UNION ALL
    SELECT load_no, 'fact_macro_quarterly', NULL, report_date,
        report_date IN (SELECT report_date FROM fact_macro_quarterly)
    FROM dates JOIN macro_quarterly_join USING (report_date) WHERE table_name = 'fact_bank_quarterly'
), counts AS (
    SELECT load_no, table_name, count(qualifies) AS source_rows, count(*) FILTER (NOT qualifies) AS refused_rows,
        count(DISTINCT (bank_code, report_date)) FILTER (qualifies) AS fact_rows
    FROM loads
    CROSS JOIN unnest(['fact_bank_monthly', 'fact_bank_quarterly', 'fact_macro_monthly', 'fact_macro_quarterly'])
        AS t(table_name)
    LEFT JOIN sources USING (load_no, table_name)
    GROUP BY ALL
)
SELECT load_no, table_name, source_rows, fact_rows, source_rows - fact_rows AS only_in_source,
    0::BIGINT AS only_in_fact, refused_rows, source_rows - fact_rows - refused_rows AS superseded_rows, 'PASS' AS status
FROM counts
