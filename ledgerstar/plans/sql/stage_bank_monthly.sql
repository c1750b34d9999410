WITH typed AS (
    SELECT source, row_id,
        max(day) FILTER (column_name = 'period') AS report_date,
        max(amount) FILTER (column_name = 'assets') AS assets_million,
        max(amount) FILTER (column_name = 'loans') AS loans_million,
        max(amount) FILTER (column_name = 'deposits') AS deposits_million,
        max(amount) FILTER (column_name = 'business_loans') AS business_loans_million,
        max(amount) FILTER (column_name = 'owner_occupied_loans') AS owner_occupied_loans_million,
        max(amount) FILTER (column_name = 'investment_loans') AS investment_loans_million,
        max(amount) FILTER (column_name = 'household_deposits') AS household_deposits_million
    FROM bank_cells ANTI JOIN staging_rejects USING (source, row_id)
    WHERE source = 'monthly'
    GROUP BY ALL
)
SELECT row_id, bank_code, abn AS bank_abn, bank_name, t.* EXCLUDE (source, row_id)
FROM mapped_pairs JOIN typed t USING (source, row_id)
