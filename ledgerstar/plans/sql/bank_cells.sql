-- Every date and number cell of both bank panels, read in each way that some job reads it.
WITH cells AS (
    SELECT 'monthly' AS source, row_id, column_name, raw_value
    FROM raw_bank_monthly UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        period, assets, loans, deposits, business_loans, owner_occupied_loans, investment_loans, household_deposits))
    UNION ALL
    SELECT 'quarterly', row_id, column_name, raw_value
    FROM raw_bank_quarterly UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (
        period, entity_quarter_end, cet1_capital, tier1_capital, total_capital, rwa,
        cet1_ratio, tier1_ratio, total_capital_ratio, lcr_ratio, nsfr_ratio, mlh_ratio))
)
SELECT *,
    column_name IN ('period', 'entity_quarter_end') AS is_date,
    nullif(trim(raw_value, ' ' || chr(160)), '') AS text,
    if(regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), text, NULL) AS numeral,
    try_cast(numeral AS DECIMAL(20, 4)) AS amount,
    try_cast(numeral AS DECIMAL(18, 6)) AS ratio,
    try_cast(numeral AS DECIMAL(20, 6)) AS wide,
    try_cast(numeral AS DECIMAL(9, 0))::INT AS serial,
    DATE '1899-12-30' + if(serial BETWEEN 0 AND 2958465, serial, NULL) AS day
FROM cells
