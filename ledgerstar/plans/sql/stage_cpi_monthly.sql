SELECT last_day(day) AS report_date,
    numbers['index_all'] AS cpi_index, numbers['yoy_all'] AS cpi_yoy_pct, numbers['mom_all'] AS cpi_mom_pct
FROM readable_national_rows
WHERE source = 'raw_cpi_monthly'
