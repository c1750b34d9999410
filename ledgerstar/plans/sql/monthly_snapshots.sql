-- The monthly bank fact twice: from all rows, and from those loaded before 2026.
SELECT snapshot, s.* EXCLUDE (row_id, bank_abn, bank_name)
FROM stage_bank_monthly s
JOIN raw_bank_monthly r USING (row_id)
JOIN (VALUES ('current'), ('pinned')) AS snapshots(snapshot)
    ON snapshot = 'current' OR epoch(loaded_at) < epoch(DATE '2026-01-01')
WHERE bank_code IS NOT NULL AND day(report_date + 1) = 1 AND COLUMNS('_million$') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot, bank_code, report_date ORDER BY loaded_at DESC, row_id DESC) = 1
