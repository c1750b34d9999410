SELECT abn, count(*) AS row_count, min(day) AS first_date, max(day) AS last_date,
    first(institution_name ORDER BY loaded_at DESC, row_id DESC) AS latest_name
FROM bank_rows ANTI JOIN mapped_pairs USING (source, row_id)
WHERE source = 'monthly'
GROUP BY abn
