SELECT table_name, report_date, count(o.cells) AS rows_before, count(*) AS rows_after,
    count(*) - count(o.cells) AS inserted_rows,
    count(*) FILTER (o.cells IS NOT NULL AND o.cells IS DISTINCT FROM n.cells) AS updated_rows,
    coalesce(sum(len(o.cells) - list_count(o.cells)), 0)::BIGINT AS null_cells_before,
    sum(len(n.cells) - list_count(n.cells))::BIGINT AS null_cells_after
FROM (SELECT * FROM model_snapshots WHERE snapshot = 'current') n
LEFT JOIN (SELECT * FROM model_snapshots WHERE snapshot = 'pinned') o USING (table_name, report_date, bank_code)
GROUP BY ALL
