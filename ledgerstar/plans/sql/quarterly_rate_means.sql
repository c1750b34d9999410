-- A mean is a sum in millionths divided by three as whole numbers, so that no double decides its rounding.
WITH sums AS (
    SELECT last_day(make_date(year(report_date), quarter(report_date) * 3, 1)) AS quarter_end, rate,
        count(*) = 3 AND count(DISTINCT report_date) FILTER (day(report_date + 1) = 1
            AND value IS NOT NULL) = 3 AS whole,
        (sum(value) * 1000000)::HUGEINT AS millionths
    FROM stage_rates UNPIVOT INCLUDE NULLS (value FOR rate IN (COLUMNS('_pct$')))
    WHERE report_date IS NOT NULL
    GROUP BY ALL
), means AS (
    SELECT *, if(whole, ((millionths + sign(millionths)) // 3)::DECIMAL(30, 0) * 0.000001, NULL) AS mean FROM sums
)
SELECT quarter_end AS report_date,
    max(mean::DECIMAL(18, 6)) FILTER (rate = 'cash_rate_target_pct') AS cash_rate_target_qtr_mean_pct,
    max(mean::DECIMAL(18, 6)) FILTER (rate = 'interbank_cash_rate_pct') AS interbank_cash_rate_qtr_mean_pct,
    max(mean::DECIMAL(18, 6)) FILTER (rate = 'bank_bill_3m_pct') AS bank_bill_3m_qtr_mean_pct
FROM means
GROUP BY ALL
