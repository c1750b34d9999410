WITH pairs AS (
    SELECT selection_id, unnest(['total_assets', 'loan_to_deposit', 'assets_yoy']) AS measure,
        unnest([n.total_assets::DOUBLE, n.loan_to_deposit, n.assets_yoy]) AS actual_value,
        unnest([o.total_assets::DOUBLE, o.loan_to_deposit, o.assets_yoy]) AS expected_value
    FROM report_selections
    LEFT JOIN (SELECT * FROM headline_measures WHERE snapshot = 'current') n USING (selection_id)
    LEFT JOIN (SELECT * FROM headline_measures WHERE snapshot = 'pinned') o USING (selection_id)
)
SELECT *, CASE
        WHEN actual_value IS NULL AND expected_value IS NULL THEN 'PASS'
        WHEN abs(actual_value - expected_value) < if(measure = 'total_assets', 1e-8, 1e-10) THEN 'PASS'
        ELSE 'FAIL'
    END AS status
FROM pairs
