-- The quarterly bank fact twice: from all rows, and from those loaded before 2026.
SELECT snapshot, s.* EXCLUDE (row_id, bank_abn, bank_name)
FROM stage_bank_quarterly s
JOIN (SELECT row_id, loaded_at FROM raw_bank_quarterly) USING (row_id)
JOIN (VALUES ('current'), ('pinned')) AS snapshots(snapshot)
    ON snapshot = 'current' OR epoch(loaded_at) < epoch(DATE '2026-01-01')
WHERE quarter(report_date) <> quarter(report_date + 1)
    AND COLUMNS('bank_code|entity_quarter_end|_million$|(cet1|tier1|capital)_ratio') IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot, bank_code, report_date ORDER BY loaded_at DESC, row_id DESC) = 1
