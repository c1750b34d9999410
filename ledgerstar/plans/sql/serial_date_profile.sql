WITH texts AS (
    SELECT 'monthly' AS source, period AS date_text FROM raw_bank_monthly
    UNION ALL SELECT 'quarterly', period FROM raw_bank_quarterly
    UNION ALL SELECT 'detail', cells[1] FROM raw_cpi_detail WHERE row_no > 10
), judged AS (
    SELECT *, trim(date_text, ' ' || chr(160)) AS text, try_cast(text AS DECIMAL(9, 0))::INT AS serial,
        CASE
            WHEN coalesce(text, '') = '' THEN 'BLANK'
            WHEN NOT regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') THEN 'MALFORMED'
            WHEN coalesce(serial, -1) NOT BETWEEN 0 AND 2958465 THEN 'OUT_OF_RANGE'
            WHEN regexp_full_match(text, '\d+') THEN 'DIGITS'
            ELSE 'NUMERIC'
        END AS verdict,
        DATE '1899-12-30' + if(verdict IN ('DIGITS', 'NUMERIC'), serial, NULL) AS day
    FROM (SELECT source, date_text, count(*) AS row_count FROM texts GROUP BY ALL)
)
SELECT source, date_text, row_count, verdict, day AS report_date, last_day(day) AS month_end,
    last_day(make_date(year(day), quarter(day) * 3, 1)) AS quarter_end,
    day(day) = 1 AS is_month_start, day = month_end AS is_month_end, day = quarter_end AS is_quarter_end,
    day(day) = 1 AND month(day) % 3 = 0 AS is_quarter_label
FROM judged
