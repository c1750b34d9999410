WITH pairs AS (
    SELECT source, bank_code, day,
        if(source = 'monthly', year(day) * 12 + month(day), year(day) * 4 + quarter(day)) AS period_no,
        if(source = 'monthly', month(day) = month(day + 1), quarter(day) = quarter(day + 1)) AS mislabelled,
        count(*) OVER (PARTITION BY source, bank_code, period_no) AS period_rows
    FROM mapped_pairs
), banks AS (
    SELECT DISTINCT unnest(['monthly', 'quarterly']) AS source, bank_code FROM bank_mapping
)
SELECT b.source, b.bank_code,
    count(p.source) AS matched_rows,
    count(p.source) - count(day) AS invalid_dates,
    min(day) AS first_date,
    max(day) AS last_date,
    count(*) FILTER (mislabelled) AS bad_label_rows,
    count(DISTINCT period_no) AS period_count,
    count(DISTINCT period_no) FILTER (period_rows > 1) AS duplicate_periods,
    max(period_no) - min(period_no) + 1 - count(DISTINCT period_no) AS missing_periods
FROM banks b LEFT JOIN pairs p ON p.source = b.source AND p.bank_code IS NOT DISTINCT FROM b.bank_code
GROUP BY ALL
