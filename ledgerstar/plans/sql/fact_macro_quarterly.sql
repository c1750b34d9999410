SELECT *
FROM macro_quarterly_join
QUALIFY count(*) OVER (PARTITION BY report_date) = 1 AND cpi_index IS NOT NULL AND cpi_qoq_pct IS NOT NULL
