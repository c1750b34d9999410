-- The monthly fact is built anew for the end of every month in which a version of that report date began.
WITH sent AS (
    SELECT DISTINCT s.* EXCLUDE (bank_abn, bank_name), loaded_at,
        last_day(timezone('UTC', loaded_at)::DATE) AS load_month
    FROM stage_bank_monthly s JOIN raw_bank_monthly r USING (row_id)
    WHERE bank_code IS NOT NULL AND day(report_date + 1) = 1 AND COLUMNS('_million$') IS NOT NULL
), vintages AS (
    SELECT DISTINCT report_date, last_day(timezone('UTC', valid_from)::DATE) AS vintage
    FROM fact_version_history WHERE table_name = 'fact_bank_monthly'
), banks AS (
    SELECT report_date, metric, vintage, min(load_month) AS first_month,
        last(amount ORDER BY loaded_at, row_id) AS amount,
        first(amount ORDER BY loaded_at, row_id DESC) AS first_amount
    FROM (SELECT * FROM sent UNPIVOT (amount FOR metric IN (COLUMNS('_million$')))) JOIN vintages USING (report_date)
    WHERE load_month <= vintage
    GROUP BY report_date, metric, vintage, bank_code
), totals AS (
    SELECT report_date, metric, vintage, count(*) AS bank_count, sum(amount) AS total,
        sum(if(first_month = vintage, first_amount, 0)) AS added
    FROM banks GROUP BY ALL
)
SELECT report_date, metric, vintage, (row_number() OVER in_time)::INTEGER AS vintage_no, bank_count,
    total::DECIMAL(30, 4) AS total_million, added::DECIMAL(30, 4) AS added_million,
    (total - added - coalesce(lag(total) OVER in_time, 0))::DECIMAL(30, 4) AS restated_million
FROM totals
WINDOW in_time AS (PARTITION BY report_date, metric ORDER BY vintage)
