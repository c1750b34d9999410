WITH staged AS (
    SELECT 'stage_rates' AS table_name, *, list_min([*COLUMNS('_pct$')]) < 0 AS wrong_sign FROM stage_rates
    UNION ALL BY NAME
    SELECT 'stage_cpi_monthly' AS table_name, *, cpi_index <= 0 AS wrong_sign,
        (report_date >= DATE '2025-04-30') = (cpi_yoy_pct IS NULL)
            OR (report_date >= DATE '2024-05-31') = (cpi_mom_pct IS NULL) AS wrong_null
    FROM stage_cpi_monthly
    UNION ALL BY NAME
    SELECT 'stage_cpi_quarterly' AS table_name, *, cpi_index <= 0 AS wrong_sign,
        (report_date <> DATE '1948-09-30') = (cpi_qoq_pct IS NULL) AS wrong_null
    FROM stage_cpi_quarterly
), sheets(table_name, months, value_columns) AS (
    VALUES ('stage_rates', 1, ['cash_rate_target_pct', 'interbank_cash_rate_pct', 'bank_bill_3m_pct']),
        ('stage_cpi_monthly', 1, ['cpi_index', 'cpi_yoy_pct', 'cpi_mom_pct']),
        ('stage_cpi_quarterly', 3, ['cpi_index', 'cpi_qoq_pct'])
), numbered AS (
    SELECT table_name, months, s.table_name AS present, report_date, wrong_sign, wrong_null,
        (year(report_date) * 12 + month(report_date) - 1) // months AS period_no,
        row_number() OVER (PARTITION BY table_name, period_no) AS copy_no
    FROM sheets LEFT JOIN staged s USING (table_name)
), judged AS (
    SELECT table_name,
        count(period_no) FILTER (copy_no = 2) AS duplicate_period_keys,
        count(present) - count(report_date) AS missing_date_rows,
        count(*) FILTER (day(report_date + 1) > 1 OR month(report_date) % months > 0) AS non_period_end_rows,
        coalesce(max(period_no) - min(period_no) + 1 - count(DISTINCT period_no), if(months = 3, 1, NULL))
            AS missing_periods_in_span,
        if(table_name = 'stage_rates', count(*) FILTER (wrong_sign), NULL) AS negative_rate_rows,
        if(table_name = 'stage_rates', NULL, count(*) FILTER (wrong_sign)) AS nonpositive_index_rows,
        if(table_name = 'stage_rates', NULL, count(*) FILTER (wrong_null)) AS unexpected_null_pattern_rows
    FROM numbered
    GROUP BY table_name, months
), described AS (
    SELECT table_name, series, count(cells.series) - count(value) AS missing,
        count(*) FILTER (value < 0) AS negative, count(*) FILTER (value = 0) AS zero
    FROM (SELECT table_name, unnest(value_columns) AS series FROM sheets)
    LEFT JOIN (SELECT * FROM staged UNPIVOT INCLUDE NULLS (value FOR series IN (COLUMNS('_pct$|_index$')))) cells
        USING (table_name, series)
    GROUP BY ALL
)
SELECT *, if(actual_count = 0, 'PASS', 'FAIL') AS status
FROM judged UNPIVOT INCLUDE NULLS (actual_count FOR check_name IN (COLUMNS(* EXCLUDE (table_name))))
WHERE actual_count IS NOT NULL OR check_name = 'missing_periods_in_span'
UNION ALL
SELECT table_name, series || '_' || kind, actual_count, 'INFO'
FROM described UNPIVOT (actual_count FOR kind IN (missing, negative, zero))
