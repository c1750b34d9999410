-- Per saved selection, the quarterly facts of the latest date that it can see.
SELECT *
FROM selected_banks JOIN selected_dates USING (selection_id) JOIN fact_bank_quarterly USING (bank_code, report_date)
QUALIFY report_date = max(report_date) OVER (PARTITION BY selection_id)
