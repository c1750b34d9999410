WITH months AS (
    SELECT report_date, count(*) AS bank_count, list(bank_code ORDER BY assets_million DESC, bank_code) AS codes,
        list(assets_million ORDER BY assets_million DESC) AS assets
    FROM fact_bank_monthly
    GROUP BY ALL
)
SELECT report_date, bank_count, codes[1] AS first_bank, codes[2] AS second_bank,
    list_sum(assets[1:2])::DECIMAL(30, 4) AS top_assets_million, list_sum(assets)::DECIMAL(30, 4) AS all_assets_million,
    top_assets_million / nullif(all_assets_million, 0) AS top_share
FROM months
