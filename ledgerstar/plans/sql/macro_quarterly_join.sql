-- Each quarter of the bank fact with its mean rates and every matching staged price row.
SELECT *
FROM (SELECT DISTINCT report_date FROM fact_bank_quarterly)
LEFT JOIN quarterly_rate_means USING (report_date)
LEFT JOIN stage_cpi_quarterly USING (report_date)
