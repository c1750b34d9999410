-- Each month of the bank fact with every matching staged rate row and price row.
SELECT *
FROM (SELECT DISTINCT report_date FROM fact_bank_monthly)
LEFT JOIN stage_rates USING (report_date)
LEFT JOIN stage_cpi_monthly USING (report_date)
