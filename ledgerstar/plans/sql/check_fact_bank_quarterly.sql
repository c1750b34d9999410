WITH counts AS (
    SELECT count(*) FILTER (report_date <> entity_quarter_end) AS entity_date_mismatch_rows,
        count(*) FILTER (list_min([lcr_ratio, nsfr_ratio, mlh_ratio]) <= 0) AS nonpositive_liquidity_rows,
        count(*) - count(lcr_ratio) AS lcr_missing_rows,
        count(*) - count(nsfr_ratio) AS nsfr_missing_rows,
        count(*) - count(mlh_ratio) AS mlh_missing_rows,
        count(*) FILTER (list_count([lcr_ratio, nsfr_ratio]) <> if(year(report_date) < 2018, 0, 2))
            AS unexpected_liquidity_pattern_rows,
        count(*) FILTER (starts_with(capital_framework, 'Basel') <> (year(report_date) <= 2022))
            AS capital_framework_mismatch_rows
    FROM fact_bank_quarterly
), checks AS (
    SELECT * FROM counts UNPIVOT (actual_count FOR check_name IN (COLUMNS(*)))
    UNION ALL
    SELECT check_name, actual_count FROM bank_fact_counts WHERE source = 'quarterly'
), sizes AS (
    SELECT count(*) AS all_rows, count(*) FILTER (year(report_date) < 2018) AS early_rows FROM fact_bank_quarterly
)
SELECT checks.*,
    CASE WHEN check_name ~ '(lcr|nsfr)_.*' THEN early_rows WHEN check_name ~ 'mlh_.*' THEN all_rows ELSE 0 END
        AS expected_count,
    if(actual_count = expected_count, 'PASS', 'FAIL') AS status
FROM checks, sizes
