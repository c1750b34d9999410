SELECT table_name, report_date, count(n.cells) AS rows_before, count(o.cells) AS rows_after,
    count(*) FILTER (o.cells IS NULL) AS removed_rows,
    count(*) FILTER (n.cells IS NULL) AS added_rows,
    count(*) FILTER (o.cells IS NOT NULL AND n.cells IS NOT NULL AND o.cells IS DISTINCT FROM n.cells) AS changed_rows
FROM (SELECT * FROM model_snapshots WHERE snapshot = 'current') n
FULL JOIN (SELECT * FROM model_snapshots WHERE snapshot = 'pinned') o USING (table_name, report_date, bank_code)
GROUP BY table_name, report_date
HAVING removed_rows + added_rows + changed_rows > 0
