WITH leftmost AS (
    SELECT workbook, sheet, series_id, min(column_no) AS column_no FROM detail_columns GROUP BY ALL
), described AS (
    SELECT c.*, u.cells[column_no] AS unit_text,
        [nullif(trim(piece, ' ' || chr(160)), '') FOR piece IN string_split(d.cells[column_no], ';')] AS pieces
    FROM leftmost c
    LEFT JOIN raw_cpi_detail d ON (d.workbook, d.sheet, d.row_no) = (c.workbook, c.sheet, 1)
    LEFT JOIN raw_cpi_detail u ON (u.workbook, u.sheet, u.row_no) = (c.workbook, c.sheet, 2)
)
SELECT workbook, sheet, series_id, column_no, pieces[2] AS category_name, pieces[3] AS place,
    CASE pieces[1]
        WHEN 'Index' THEN 'cpi_index'
        WHEN 'Quarterly change' THEN 'cpi_qoq_pct'
        WHEN 'Contribution' THEN 'cpi_contribution_index_points'
    END AS metric,
    nullif(trim(unit_text, ' ' || chr(160)), '') AS unit
FROM described
