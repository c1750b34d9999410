-- Each saved selection with every bank that it selects.
SELECT selection_id, bank_code
FROM report_selections
JOIN (SELECT DISTINCT bank_code FROM bank_mapping WHERE bank_code IS NOT NULL)
    ON bank_codes IS NULL OR list_contains(bank_codes, bank_code)
