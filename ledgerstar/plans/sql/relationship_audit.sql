WITH links AS (
    SELECT 'dim_bank' AS parent_name, unnest(['fact_bank_monthly', 'fact_bank_quarterly']) AS fact_name
    UNION ALL
    SELECT 'dim_date',
        unnest(['fact_bank_monthly', 'fact_bank_quarterly', 'fact_macro_monthly', 'fact_macro_quarterly'])
), children AS (
    SELECT links.*, row_number() OVER () AS row_no, if(parent_name = 'dim_bank', bank_code, day::VARCHAR) AS key
    FROM links JOIN model_keys ON table_name = fact_name
), parents AS (
    SELECT table_name AS parent_name, if(table_name = 'dim_bank', bank_code, day::VARCHAR) AS key FROM model_keys
), bad_keys AS (
    SELECT parent_name, key FROM parents GROUP BY ALL HAVING key IS NULL OR count(*) > 1
), counts AS (
    SELECT l.parent_name, fact_name, count(DISTINCT row_no) AS fact_rows, count(row_no) AS joined_rows,
        count(row_no) - count(p.key) AS unmatched_rows,
        (SELECT count(*) FROM bad_keys b WHERE b.parent_name = l.parent_name) AS bad_parent_keys
    FROM links l LEFT JOIN children USING (parent_name, fact_name) LEFT JOIN parents p USING (parent_name, key)
    GROUP BY l.parent_name, fact_name
)
SELECT *,
    if(fact_rows > 0 AND fact_rows = joined_rows AND unmatched_rows + bad_parent_keys = 0, 'PASS', 'FAIL') AS status
FROM counts
