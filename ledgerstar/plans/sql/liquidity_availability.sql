WITH observations AS (
    SELECT bank_code, upper(replace(column_name, '_ratio', '')) AS metric, if(wide IS NULL, NULL, p.day) AS seen
    FROM mapped_pairs p JOIN bank_cells USING (source, row_id)
    WHERE column_name IN ('lcr_ratio', 'nsfr_ratio', 'mlh_ratio')
)
SELECT bank_code, metric, count(DISTINCT seen) AS valid_quarters, min(seen) AS first_date, max(seen) AS last_date,
    (year(last_date) - year(first_date)) * 4 + quarter(last_date) - quarter(first_date) + 1 - valid_quarters AS gaps
FROM observations
GROUP BY bank_code, metric
