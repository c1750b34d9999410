WITH changes AS (
    SELECT bank_code, report_date,
        CASE WHEN count(revision) = 0 THEN 'INSERTED' WHEN bool_or(revision <> 0) THEN 'UPDATED' ELSE 'UNCHANGED' END
            AS change_kind
    FROM amount_revisions
    GROUP BY ALL
)
SELECT * FROM fact_bank_monthly JOIN changes USING (bank_code, report_date)
