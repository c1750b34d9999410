WITH quarters AS (
    SELECT DISTINCT make_date(year(report_date), quarter(report_date) * 3, 1) AS day
    FROM stage_bank_quarterly
    WHERE report_date IS NOT NULL
)
SELECT workbook, metric, count(DISTINCT (sheet, column_no)) AS series_count,
    series_count * (SELECT count(*) FROM quarters) AS required_cells,
    count(day) AS matched_cells, count(number) AS numeric_cells,
    series_count * (SELECT count(*) FROM quarters) - count(DISTINCT (sheet, column_no, day)) FILTER (number IS NOT NULL)
        AS unavailable_cells
FROM column_families
LEFT JOIN (SELECT * FROM detail_cells JOIN quarters USING (day)) USING (workbook, sheet, column_no)
GROUP BY workbook, metric
