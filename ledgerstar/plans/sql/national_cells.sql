-- One row per row of a national sheet and series that the model uses, with its date and number.
WITH sheets AS (
    SELECT 'raw_rates' AS source, row_number() OVER () AS row_no, period_raw,
        ['mm_target', 'mm_interbank', 'mm_bill_3m'] AS names, [mm_target, mm_interbank, mm_bill_3m] AS cells
    FROM raw_rates
    UNION ALL
    SELECT 'raw_cpi_monthly', row_number() OVER (), period_raw,
        ['index_all', 'yoy_all', 'mom_all'], [index_all, yoy_all, mom_all]
    FROM raw_cpi_monthly
    UNION ALL
    SELECT 'raw_cpi_quarterly', row_number() OVER (), period_raw, ['index_all', 'qoq_all'], [index_all, qoq_all]
    FROM raw_cpi_quarterly
), cells AS (
    SELECT source, row_no, period_raw, unnest(names) AS series, unnest(cells) AS raw_value FROM sheets
)
SELECT *,
    try_cast(regexp_extract(period_raw, '^[ \xA0]*(\d+)[ \xA0]*$', 1) AS INT) AS serial,
    DATE '1899-12-30' + if(serial <= 2958465, serial, NULL) AS day,
    nullif(trim(raw_value, ' ' || chr(160)), '') AS text,
    try_cast(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(18, 6)) AS number
FROM cells
