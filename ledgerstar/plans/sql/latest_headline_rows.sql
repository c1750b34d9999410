SELECT workbook, day AS source_quarter, dense_rank() OVER (PARTITION BY workbook ORDER BY day DESC)::INT AS recency,
    a.cpi_index, a.cpi_qoq_pct, b.cpi_contribution_index_points
FROM (SELECT * FROM headline_rows WHERE sheet = 'Data1') a
FULL JOIN (SELECT * FROM headline_rows WHERE sheet = 'Data2') b USING (workbook, day)
WHERE day IS NOT NULL
QUALIFY recency <= 5
