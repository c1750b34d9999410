-- Every row of the four facts, as a list of texts: now, and from the panel rows loaded before 2026.
SELECT 'fact_bank_monthly' AS table_name, snapshot, report_date, bank_code,
    list_value(UNPACK(COLUMNS(* EXCLUDE (snapshot))::VARCHAR)) AS cells
FROM monthly_snapshots
UNION ALL
SELECT 'fact_bank_quarterly', snapshot, report_date, bank_code,
    list_value(UNPACK(COLUMNS(* EXCLUDE (snapshot))::VARCHAR))
FROM quarterly_snapshots
UNION ALL
SELECT 'fact_macro_monthly', snapshot, report_date, '', list_value(UNPACK(COLUMNS(m.*)::VARCHAR))
FROM fact_macro_monthly m JOIN (SELECT DISTINCT snapshot, report_date FROM monthly_snapshots) USING (report_date)
UNION ALL
SELECT 'fact_macro_quarterly', snapshot, report_date, '', list_value(UNPACK(COLUMNS(m.*)::VARCHAR))
FROM fact_macro_quarterly m
JOIN (SELECT DISTINCT snapshot, report_date FROM quarterly_snapshots) USING (report_date)
