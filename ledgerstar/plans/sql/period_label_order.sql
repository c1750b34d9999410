WITH labels AS (
    SELECT calendar_date, unnest(['month_name', 'year_month', 'year_quarter']) AS label_kind,
        unnest([month_name, year_month, year_quarter]) AS label,
        unnest([month_number, year_month_sort, year_quarter_sort]) AS sort_key
    FROM dim_date
)
SELECT label_kind, label, sort_key, dense_rank() OVER (PARTITION BY label_kind ORDER BY sort_key)::INT AS position,
    report_date, (assets * 0.001)::DECIMAL(30, 7) AS total_assets
FROM labels LEFT JOIN monthly_balances ON bank_code IS NULL AND report_date = calendar_date
QUALIFY row_number() OVER (PARTITION BY label_kind, label ORDER BY report_date DESC NULLS LAST) = 1
