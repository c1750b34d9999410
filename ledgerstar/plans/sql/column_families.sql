-- Each series column with every distinct metric that the pinned layout gives to its position.
SELECT DISTINCT c.*, coalesce(b.metric, 'unassigned') AS metric
FROM detail_columns c
LEFT JOIN sheet_blocks b ON b.workbook = c.workbook AND b.sheet = c.sheet AND column_no BETWEEN first_col AND last_col
