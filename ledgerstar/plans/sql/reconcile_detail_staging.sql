WITH sheets AS (
    SELECT workbook, last_day(day), series_id, category_name, metric, unit, sheet, number
    FROM detail_cells JOIN series_catalog USING (workbook, sheet, series_id)
), sides AS (
    SELECT workbook, 'sheets' AS side FROM sheets
    UNION ALL SELECT workbook, 'staging' FROM stage_cpi_detail
    UNION ALL SELECT workbook, 'only sheets' FROM (FROM sheets EXCEPT ALL FROM stage_cpi_detail)
    UNION ALL SELECT workbook, 'only staging' FROM (FROM stage_cpi_detail EXCEPT ALL FROM sheets)
)
SELECT workbook,
    count(*) FILTER (side = 'sheets') AS sheet_cells, count(*) FILTER (side = 'staging') AS staged_cells,
    count(*) FILTER (side = 'only sheets') AS only_in_sheets,
    count(*) FILTER (side = 'only staging') AS only_in_staging,
    if(only_in_sheets + only_in_staging = 0, 'PASS', 'FAIL') AS status
FROM sides
GROUP BY workbook
