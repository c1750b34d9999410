WITH RECURSIVE names AS (
    SELECT DISTINCT abn, nullif(trim(institution_name, ' ' || chr(160)), '') AS name
    FROM bank_rows
    WHERE source = 'monthly' AND abn IS NOT NULL
), reach(abn, other) AS (
    SELECT abn, abn FROM names
    UNION
    SELECT reach.abn, b.abn FROM reach JOIN names a ON a.abn = reach.other JOIN names b ON b.name = a.name
)
SELECT abn, min(other) AS lineage_abn, count(*) AS lineage_size FROM reach GROUP BY abn
