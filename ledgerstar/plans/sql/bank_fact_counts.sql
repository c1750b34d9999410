-- The counts that the checks of both bank facts have in common.
WITH panels(source, months, periods, span_start, span_end) AS (
    VALUES ('monthly', 1, 89, DATE '2019-03-31', DATE '2026-07-31'),
        ('quarterly', 3, 53, DATE '2013-03-31', DATE '2026-03-31')
), facts AS (
    SELECT 'monthly' AS source, bank_code, report_date, [*COLUMNS('_million$')]::DOUBLE[] AS required
    FROM fact_bank_monthly
    UNION ALL
    SELECT 'quarterly', bank_code, report_date, [*COLUMNS('_million$|(cet1|tier1|capital)_ratio')]::DOUBLE[]
    FROM fact_bank_quarterly
), staged AS (
    SELECT 'monthly' AS source, bank_code, bank_abn, bank_name FROM stage_bank_monthly
    UNION ALL SELECT 'quarterly', bank_code, bank_abn, bank_name FROM stage_bank_quarterly
), judged AS (
    SELECT *, day(report_date + 1) = 1 AND month(report_date) % months = 0 AS on_period_end,
        row_number() OVER (PARTITION BY source, bank_code, report_date) AS copy_no,
        count(DISTINCT report_date) OVER bank = periods
            AND min(report_date) OVER bank = span_start AND max(report_date) OVER bank = span_end AS whole_calendar,
        (SELECT count(*) FROM bank_mapping m WHERE m.bank_code = facts.bank_code) AS partners
    FROM panels LEFT JOIN facts USING (source)
    WINDOW bank AS (PARTITION BY source, bank_code)
), counts AS (
    SELECT source,
        abs(count(report_date) - periods * (SELECT count(DISTINCT bank_code) FROM bank_mapping))
            AS row_count_difference,
        (SELECT count(DISTINCT bank_code) FROM bank_mapping) - count(DISTINCT bank_code) AS bank_count_difference,
        count(*) FILTER (copy_no = 2) AS duplicate_keys,
        count(DISTINCT bank_code) FILTER (NOT whole_calendar) AS bank_calendar_mismatches,
        count(*) FILTER (trim(bank_code, ' ' || chr(160)) = '' OR list_count(required) < 7)
            AS missing_required_values_rows,
        count(*) FILTER (NOT on_period_end) AS non_period_end_rows,
        count(report_date) FILTER (partners = 0) AS unmatched_bank_rows,
        count(*) FILTER (year(report_date) NOT BETWEEN 2013 AND 2026) AS unmatched_date_rows,
        count(*) FILTER (list_min(required) <= 0) AS nonpositive_amount_rows,
        (SELECT count(*) FROM (SELECT 1 FROM bank_mapping GROUP BY bank_code HAVING count(*) > 1))
            AS duplicate_bank_dimension_keys,
        (SELECT count(*) - count(code || abn || name) FROM trimmed_mapping) AS invalid_bank_dimension_rows,
        sum(greatest(partners - 1, 0))::BIGINT AS lookup_join_row_difference,
        (
            SELECT count(*) FROM staged s JOIN bank_mapping m USING (bank_code)
            WHERE s.source = judged.source
                AND (s.bank_abn IS DISTINCT FROM m.bank_abn OR s.bank_name IS DISTINCT FROM m.bank_name)
        ) AS bank_attribute_mismatch_rows
    FROM judged
    GROUP BY source, periods
)
SELECT * FROM counts UNPIVOT (actual_count FOR check_name IN (COLUMNS(* EXCLUDE (source))))
