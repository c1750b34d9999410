WITH monthly AS (
    SELECT abs(count(*) - 89) AS row_count_difference,
        (if(min(report_date) = DATE '2019-03-31', 0, 1) + if(max(report_date) = DATE '2026-07-31', 0, 1))::BIGINT
            AS boundary_mismatches,
        coalesce(max(period_no) - min(period_no) + 1 - count(*), 0) AS missing_periods_in_span,
        (SELECT count(DISTINCT report_date) FROM fact_bank_monthly ANTI JOIN fact_macro_monthly USING (report_date))
            AS missing_bank_periods,
        count(*) FILTER (report_date NOT IN (SELECT report_date FROM fact_bank_monthly)) AS extra_macro_periods,
        count(*) FILTER (year(report_date) NOT BETWEEN 2013 AND 2026) AS unmatched_date_rows,
        count(*) FILTER (list_count(rates) < 3) AS missing_rate_rows,
        count(*) FILTER (list_min(rates) <= 0) AS nonpositive_rate_rows,
        count(*) FILTER (cpi_index <= 0) AS nonpositive_index_rows,
        count(*) FILTER (
            [cpi_index IS NULL, cpi_mom_pct IS NULL, cpi_yoy_pct IS NULL]
                <> [report_date < DATE '2024-04-30', report_date < DATE '2024-05-31', report_date < DATE '2025-04-30']
        ) AS unexpected_cpi_null_pattern_rows,
        count(*) - count(cpi_index) AS cpi_index_missing,
        count(*) - count(cpi_yoy_pct) AS cpi_yoy_missing,
        count(*) - count(cpi_mom_pct) AS cpi_mom_missing,
        count(*) FILTER (cpi_mom_pct < 0) AS cpi_mom_negative,
        count(*) FILTER (cpi_mom_pct = 0) AS cpi_mom_zero
    FROM (
        SELECT *, year(report_date) * 12 + month(report_date) AS period_no, [*COLUMNS('rate|bill')] AS rates
        FROM fact_macro_monthly
    )
), quarterly AS (
    SELECT abs(count(*) - 53) AS row_count_difference,
        (if(min(report_date) = DATE '2013-03-31', 0, 1) + if(max(report_date) = DATE '2026-03-31', 0, 1))::BIGINT
            AS boundary_mismatches,
        coalesce(max(period_no) - min(period_no) + 1 - count(*), 0) AS missing_periods_in_span,
        (SELECT count(DISTINCT report_date) FROM fact_bank_quarterly ANTI JOIN fact_macro_quarterly USING (report_date))
            AS missing_bank_periods,
        count(*) FILTER (report_date NOT IN (SELECT report_date FROM fact_bank_quarterly)) AS extra_macro_periods,
        count(*) FILTER (year(report_date) NOT BETWEEN 2013 AND 2026) AS unmatched_date_rows,
        count(*) FILTER (list_count(rates) < 3) AS missing_rate_rows,
        count(*) FILTER (list_min(rates) <= 0) AS nonpositive_rate_rows,
        count(*) FILTER (cpi_index <= 0) AS nonpositive_index_rows,
        (SELECT count(DISTINCT report_date) FROM fact_bank_quarterly ANTI JOIN stage_cpi_quarterly USING (report_date))
            AS unmatched_cpi_quarters
    FROM (
        SELECT *, year(report_date) * 4 + quarter(report_date) AS period_no, [*COLUMNS('_mean_pct$')] AS rates
        FROM fact_macro_quarterly
    )
), checks AS (
    SELECT 'fact_macro_monthly' AS table_name, * FROM monthly UNPIVOT (actual_count FOR check_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'fact_macro_quarterly', * FROM quarterly UNPIVOT (actual_count FOR check_name IN (COLUMNS(*)))
)
SELECT *,
    CASE WHEN starts_with(check_name, 'cpi_') THEN 'INFO' WHEN actual_count = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM checks
