WITH monthly AS (
    SELECT count(*) FILTER (copy_no = 2) AS duplicate_keys,
        count(*) - count(report_date) FILTER (trim(bank_code, ' ' || chr(160)) <> '') AS missing_key_rows,
        count(*) FILTER (filled < 7) AS missing_amount_rows
    FROM (
        SELECT *, list_count([*COLUMNS('_million$')]) AS filled,
            row_number() OVER (PARTITION BY bank_code, report_date) AS copy_no
        FROM stage_bank_monthly
    )
), quarterly AS (
    SELECT count(*) FILTER (copy_no = 2) AS duplicate_keys,
        count(*) - count(report_date - entity_quarter_end) FILTER (trim(bank_code, ' ' || chr(160)) <> '')
            AS missing_key_rows,
        count(*) FILTER (filled < 7) AS missing_capital_rows,
        count(*) - count(lcr_ratio) AS lcr_missing_rows,
        count(*) - count(nsfr_ratio) AS nsfr_missing_rows,
        count(*) - count(mlh_ratio) AS mlh_missing_rows,
        count(report_date) FILTER (list_count([lcr_ratio, nsfr_ratio]) <> if(year(report_date) < 2018, 0, 2))
            AS unexpected_liquidity_pattern_rows
    FROM (
        SELECT *, list_count([*COLUMNS('_million$|(cet1|tier1|capital)_ratio')]) AS filled,
            row_number() OVER (PARTITION BY bank_code, report_date) AS copy_no
        FROM stage_bank_quarterly
    )
), checks AS (
    SELECT 'stage_bank_monthly' AS table_name, * FROM monthly UNPIVOT (actual_count FOR check_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'stage_bank_quarterly', * FROM quarterly UNPIVOT (actual_count FOR check_name IN (COLUMNS(*)))
), sizes AS (
    SELECT count(*) AS all_rows, count(*) FILTER (year(report_date) < 2018) AS early_rows FROM stage_bank_quarterly
)
SELECT checks.*,
    CASE WHEN check_name ~ '(lcr|nsfr)_.*' THEN early_rows WHEN check_name ~ 'mlh_.*' THEN all_rows ELSE 0 END
        AS expected_count,
    if(actual_count = expected_count, 'PASS', 'FAIL') AS status
FROM checks, sizes
