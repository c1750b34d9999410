SELECT workbook, metric, count(DISTINCT series_id) AS series_count, count(*) AS rows_checked,
    count(*) - count(text) AS missing_count, count(text) - count(number) AS cast_fail_count,
    count(*) FILTER (number < 0) AS negative_count, count(*) FILTER (number = 0) AS zero_count
FROM detail_cells JOIN column_families USING (workbook, sheet, column_no, series_id)
GROUP BY ALL
