SELECT workbook, last_day(day) AS report_date, series_id, category_name, metric, unit,
    sheet AS source_sheet, number AS metric_value
FROM detail_cells JOIN series_catalog USING (workbook, sheet, series_id)
WHERE (date_text IS NULL OR day IS NOT NULL) AND (text IS NULL OR number IS NOT NULL)
