WITH codes AS (
    SELECT bank_code, count(*) AS mapping_rows,
        count(*) FILTER (code IS NULL OR abn IS NULL OR name IS NULL) AS blank_rows,
        count(DISTINCT abn) AS abn_count,
        count(DISTINCT abn) FILTER (EXISTS (
            SELECT 1 FROM trimmed_mapping o WHERE o.abn = m.abn AND o.bank_code IS DISTINCT FROM m.bank_code
        )) AS shared_abns,
        list(DISTINCT abn) AS identifiers, list(DISTINCT name) AS names
    FROM trimmed_mapping m
    GROUP BY bank_code
), reported AS (
    SELECT row_id, abn, trim(institution_name, ' ' || chr(160)) AS name FROM bank_rows WHERE source = 'monthly'
)
SELECT bank_code, mapping_rows, blank_rows, abn_count, shared_abns,
    count(row_id) AS raw_rows,
    count(*) FILTER (name <> '' AND NOT list_contains(names, name)) AS name_drift_rows,
    if(mapping_rows = 1 AND blank_rows + shared_abns = 0, 'PASS', 'FAIL') AS status
FROM (SELECT *, unnest(identifiers) AS abn FROM codes) LEFT JOIN reported USING (abn)
GROUP BY ALL
