-- The texts are rounded in whole numbers: each is a count of hundredths, taken half away from zero.
WITH banks AS (
    SELECT n.bank_code, n.assets_million AS assets, nullif(o.assets_million, 0) AS prior,
        nullif(sum(n.assets_million) OVER (), 0) AS market,
        row_number() OVER (ORDER BY n.assets_million DESC, n.bank_code)::INT AS position
    FROM fact_bank_monthly n
    LEFT JOIN fact_bank_monthly o ON o.bank_code = n.bank_code AND o.report_date = DATE '2025-07-31'
    WHERE n.report_date = DATE '2026-07-31'
), quotients AS (
    SELECT bank_code, unnest(['assets', 'share', 'yoy']) AS shown,
        (unnest([assets, assets * 100, (assets - prior) * 100]) * 1000000)::HUGEINT AS top,
        (unnest([1000, market, prior]) * 10000)::HUGEINT AS bottom
    FROM banks
), texts AS (
    SELECT *, (2 * abs(top) + abs(bottom)) // (2 * abs(bottom)) AS hundredths,
        if(hundredths > 0 AND sign(top) <> sign(bottom), '-', '')
            || if(shown = 'assets', format('{:,}', hundredths // 100), (hundredths // 100)::VARCHAR)
            || '.' || lpad((hundredths % 100)::VARCHAR, 2, '0') AS text
    FROM quotients
)
SELECT bank_code, position, (assets * 0.001)::DECIMAL(30, 7) AS assets_bn, assets / market AS peer_share,
    (assets - prior) / prior AS assets_yoy, max(text) FILTER (shown = 'assets') AS assets_text,
    coalesce(max(text) FILTER (shown = 'share') || '%', 'BLANK') AS share_text,
    coalesce(max(text) FILTER (shown = 'yoy') || '%', 'BLANK') AS yoy_text
FROM banks JOIN texts USING (bank_code)
GROUP BY ALL
