WITH points AS (
    SELECT bank_code, report_date, measure, value::DECIMAL(24, 6) AS value
    FROM monthly_balances UNPIVOT (value FOR measure IN (COLUMNS(* EXCLUDE (bank_code, report_date))))
    WHERE bank_code IS NOT NULL
    UNION ALL
    SELECT * FROM published_ratios WHERE value IS NOT NULL
)
SELECT report_date, measure, side, bank_code, value
FROM (SELECT *, unnest(['HIGHEST', 'LOWEST']) AS side FROM points)
QUALIFY rank() OVER (PARTITION BY report_date, measure, side ORDER BY if(side = 'LOWEST', value, -value)) = 1
