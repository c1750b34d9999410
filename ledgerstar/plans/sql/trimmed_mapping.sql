-- The bank mapping with each field also trimmed, and null if blank.
SELECT *,
    nullif(trim(bank_code, ' ' || chr(160)), '') AS code,
    nullif(trim(bank_abn, ' ' || chr(160)), '') AS abn,
    nullif(trim(bank_name, ' ' || chr(160)), '') AS name
FROM bank_mapping
