-- Every data row of a category sheet with every series column of that sheet.
SELECT workbook, sheet, column_no, series_id, cells[1] AS date_text, day,
    nullif(trim(cells[column_no], ' ' || chr(160)), '') AS text,
    try_cast(regexp_extract(text, '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DECIMAL(18, 6)) AS number
FROM detail_rows JOIN detail_columns USING (workbook, sheet)
