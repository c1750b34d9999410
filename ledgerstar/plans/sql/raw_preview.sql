SELECT row_number() OVER (ORDER BY loaded_at DESC, row_id DESC)::INT AS position,
    row_id, period, abn, institution_name, loans, deposits
FROM raw_bank_monthly
QUALIFY position <= 5
