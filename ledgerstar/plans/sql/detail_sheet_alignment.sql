WITH dates AS (
    SELECT workbook, sheet, row_no, day, year(day) * 4 + quarter(day) AS quarter_no,
        count(*) OVER (PARTITION BY workbook, sheet, quarter_no) AS quarter_rows,
        count(DISTINCT sheet) OVER (PARTITION BY workbook, day) AS sheets
    FROM detail_rows
    WHERE sheet IN ('Data1', 'Data2')
), counts AS (
    SELECT workbook, sheet,
        abs(count(row_no) - 312) AS row_count_difference,
        abs(count(DISTINCT quarter_no) - 312) AS quarter_count_difference,
        count(row_no) - count(day) AS invalid_dates,
        count(*) FILTER (day(day) > 1 OR month(day) % 3 > 0) AS non_quarter_label_rows,
        count(DISTINCT quarter_no) FILTER (quarter_rows > 1) AS duplicate_quarter_groups,
        coalesce(max(quarter_no) - min(quarter_no) + 1 - count(DISTINCT quarter_no), 1) AS missing_quarters_in_span,
        (if(min(day) = DATE '1948-09-01', 0, 1) + if(max(day) = DATE '2026-06-01', 0, 1))::BIGINT
            AS endpoint_mismatches,
        count(DISTINCT day) FILTER (sheets = 1) AS dates_only_in_
    FROM (SELECT DISTINCT workbook, unnest(['Data1', 'Data2']) AS sheet FROM raw_cpi_detail)
    LEFT JOIN dates USING (workbook, sheet)
    GROUP BY ALL
)
SELECT workbook, if(name = 'dates_only_in_', 'Cross_sheet', sheet) AS scope_name,
    if(name = 'dates_only_in_', name || lower(sheet), name) AS check_name, issue_count
FROM counts UNPIVOT (issue_count FOR name IN (COLUMNS(* EXCLUDE (workbook, sheet))))
