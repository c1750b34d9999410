WITH metrics AS (
    SELECT 'monthly' AS source, unnest([
        'assets', 'loans', 'deposits', 'business_loans', 'owner_occupied_loans', 'investment_loans',
        'household_deposits'
    ]) AS metric
    UNION ALL
    SELECT 'quarterly', unnest([
        'cet1_capital', 'tier1_capital', 'total_capital', 'rwa',
        'cet1_ratio', 'tier1_ratio', 'total_capital_ratio', 'lcr_ratio', 'nsfr_ratio', 'mlh_ratio'
    ])
), cells AS (
    SELECT source, row_id, column_name AS metric, text, if(source = 'monthly', sign(amount), sign(wide)) AS signum
    FROM mapped_pairs JOIN bank_cells USING (source, row_id)
)
SELECT source, metric,
    count(row_id) AS rows_checked,
    count(row_id) - count(text) AS missing_count,
    count(text) - count(signum) AS cast_fail_count,
    count(*) FILTER (signum < 0) AS negative_count,
    count(*) FILTER (signum = 0) AS zero_count
FROM metrics LEFT JOIN cells USING (source, metric)
GROUP BY ALL
