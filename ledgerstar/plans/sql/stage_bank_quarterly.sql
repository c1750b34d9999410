WITH typed AS (
    SELECT source, row_id,
        max(day) FILTER (column_name = 'period') AS report_date,
        max(day) FILTER (column_name = 'entity_quarter_end') AS entity_quarter_end,
        max(amount) FILTER (column_name = 'cet1_capital') AS cet1_capital_million,
        max(amount) FILTER (column_name = 'tier1_capital') AS tier1_capital_million,
        max(amount) FILTER (column_name = 'total_capital') AS total_capital_million,
        max(amount) FILTER (column_name = 'rwa') AS rwa_million,
        max(ratio) FILTER (column_name = 'cet1_ratio') AS cet1_ratio,
        max(ratio) FILTER (column_name = 'tier1_ratio') AS tier1_ratio,
        max(ratio) FILTER (column_name = 'total_capital_ratio') AS total_capital_ratio,
        max(ratio) FILTER (column_name = 'lcr_ratio') AS lcr_ratio,
        max(ratio) FILTER (column_name = 'nsfr_ratio') AS nsfr_ratio,
        max(ratio) FILTER (column_name = 'mlh_ratio') AS mlh_ratio
    FROM bank_cells ANTI JOIN staging_rejects USING (source, row_id)
    WHERE source = 'quarterly'
    GROUP BY ALL
)
SELECT row_id, bank_code, abn AS bank_abn, bank_name, t.* EXCLUDE (source, row_id),
    if(year(report_date) <= 2022, 'Basel III (2013-2022)', 'ADI capital framework (2023+)') AS capital_framework
FROM mapped_pairs JOIN typed t USING (source, row_id)
