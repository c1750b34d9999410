SELECT s.workbook, s.series_id, report_date, year(report_date) || ' Q' || quarter(report_date) AS year_quarter,
    source_sheet, c.category_name, c.place, c.metric, c.unit, metric_value
FROM stage_cpi_detail s
JOIN series_catalog c ON (c.workbook, c.sheet, c.series_id) = (s.workbook, s.source_sheet, s.series_id)
WHERE quarter(report_date) <> quarter(report_date + 1)
QUALIFY count(*) OVER (PARTITION BY s.workbook, s.series_id, report_date) = 1
