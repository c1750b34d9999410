WITH joined AS (
    SELECT r.report_date AS rate_date, c.report_date AS price_date, cpi_index, cpi_yoy_pct, cpi_mom_pct,
        list_count([cash_rate_target_pct, interbank_cash_rate_pct, bank_bill_3m_pct]) AS rates,
        row_number() OVER (PARTITION BY bank_code, report_date) AS copy_no
    FROM stage_bank_monthly LEFT JOIN stage_rates r USING (report_date)
    LEFT JOIN stage_cpi_monthly c USING (report_date)
), staged AS (
    SELECT count(*) AS all_rows,
        count(*) FILTER (report_date < DATE '2024-04-30') AS before_index,
        count(*) FILTER (report_date < DATE '2025-04-30') AS before_yoy,
        count(*) FILTER (report_date < DATE '2024-05-31') AS before_mom
    FROM stage_bank_monthly
), counts AS (
    SELECT (SELECT all_rows FROM staged) AS bank_rows_before,
        count(*) AS bank_rows_after,
        count(*) FILTER (copy_no = 2) AS duplicate_joined_keys,
        count(*) - count(rate_date) AS unmatched_rate_rows,
        count(*) FILTER (rates < 3) AS missing_rate_value_rows,
        count(*) - count(price_date) AS unmatched_cpi_rows,
        count(*) - count(cpi_index) AS cpi_index_unavailable_rows,
        count(*) - count(cpi_yoy_pct) AS cpi_yoy_unavailable_rows,
        count(*) - count(cpi_mom_pct) AS cpi_mom_unavailable_rows
    FROM joined
)
SELECT check_name, actual_count,
    CASE
        WHEN check_name IN ('bank_rows_before', 'bank_rows_after') THEN all_rows
        WHEN check_name IN ('unmatched_cpi_rows', 'cpi_index_unavailable_rows') THEN before_index
        WHEN check_name = 'cpi_yoy_unavailable_rows' THEN before_yoy
        WHEN check_name = 'cpi_mom_unavailable_rows' THEN before_mom
        ELSE 0
    END AS expected_count,
    if(actual_count = expected_count, 'PASS', 'FAIL') AS status
FROM counts UNPIVOT (actual_count FOR check_name IN (COLUMNS(*))), staged
