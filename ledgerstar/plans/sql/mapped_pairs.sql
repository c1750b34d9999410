-- Every pair of a panel row and a mapping row with the same identifier.
SELECT r.*, m.bank_code, m.bank_name
FROM bank_rows r JOIN trimmed_mapping m USING (abn)
