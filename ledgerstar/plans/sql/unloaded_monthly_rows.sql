WITH left_over AS (
    SELECT * EXCLUDE (row_id, bank_abn, bank_name) FROM stage_bank_monthly
    EXCEPT ALL
    SELECT * FROM fact_bank_monthly
)
SELECT *, count(*) AS surplus FROM left_over GROUP BY ALL
