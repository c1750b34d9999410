SELECT row_number() OVER (ORDER BY count(*) DESC, abn NULLS LAST, period NULLS LAST)::INT AS position,
    abn, period, count(*) AS duplicate_count, count(*) OVER () AS total_groups
FROM raw_bank_monthly
GROUP BY abn, period
HAVING duplicate_count > 1
QUALIFY position <= 20
