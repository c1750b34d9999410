-- The columns of the category sheets that have a series id.
WITH ids AS (
    SELECT workbook, sheet, generate_subscripts(cells, 1) AS column_no, unnest(cells) AS id_text
    FROM raw_cpi_detail
    WHERE row_no = 10
)
SELECT workbook, sheet, column_no::INT AS column_no, trim(id_text, ' ' || chr(160)) AS series_id
FROM ids
WHERE column_no > 1 AND series_id <> ''
