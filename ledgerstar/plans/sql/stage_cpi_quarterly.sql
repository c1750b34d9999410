SELECT last_day(day) AS report_date, numbers['index_all'] AS cpi_index, numbers['qoq_all'] AS cpi_qoq_pct
FROM readable_national_rows
WHERE source = 'raw_cpi_quarterly'
