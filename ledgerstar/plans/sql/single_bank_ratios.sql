WITH sizes AS (
    SELECT selection_id, count(bank_code) AS banks
    FROM report_selections LEFT JOIN selected_banks USING (selection_id)
    GROUP BY ALL
)
SELECT s.selection_id, banks AS selected_banks, report_date, cet1_ratio, lcr_ratio, nsfr_ratio
FROM sizes s LEFT JOIN closing_quarterly_facts f ON f.selection_id = if(banks = 1, s.selection_id, NULL)
