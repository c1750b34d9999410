-- Every staged row of both panels, with its load time, whether it may enter its fact, and its values by column name.
SELECT 'fact_bank_monthly' AS table_name, bank_code, report_date, row_id, loaded_at,
    coalesce(day(report_date + 1) = 1, false) AND list_count([bank_code, assets_million::VARCHAR,
        loans_million::VARCHAR, deposits_million::VARCHAR, business_loans_million::VARCHAR,
        owner_occupied_loans_million::VARCHAR, investment_loans_million::VARCHAR,
        household_deposits_million::VARCHAR]) = 8 AS qualifies,
    MAP {
        'assets_million': assets_million::VARCHAR, 'loans_million': loans_million::VARCHAR,
        'deposits_million': deposits_million::VARCHAR, 'business_loans_million': business_loans_million::VARCHAR,
        'owner_occupied_loans_million': owner_occupied_loans_million::VARCHAR,
        'investment_loans_million': investment_loans_million::VARCHAR,
        'household_deposits_million': household_deposits_million::VARCHAR
    } AS content
FROM stage_bank_monthly JOIN (SELECT row_id, loaded_at FROM raw_bank_monthly) USING (row_id)
UNION ALL
SELECT 'fact_bank_quarterly', bank_code, report_date, row_id, loaded_at,
    coalesce(quarter(report_date) <> quarter(report_date + 1), false) AND list_count([bank_code,
        entity_quarter_end::VARCHAR, cet1_capital_million::VARCHAR, tier1_capital_million::VARCHAR,
        total_capital_million::VARCHAR, rwa_million::VARCHAR, cet1_ratio::VARCHAR, tier1_ratio::VARCHAR,
        total_capital_ratio::VARCHAR]) = 9,
    MAP {
        'entity_quarter_end': entity_quarter_end::VARCHAR, 'cet1_capital_million': cet1_capital_million::VARCHAR,
        'tier1_capital_million': tier1_capital_million::VARCHAR,
        'total_capital_million': total_capital_million::VARCHAR, 'rwa_million': rwa_million::VARCHAR,
        'cet1_ratio': cet1_ratio::VARCHAR, 'tier1_ratio': tier1_ratio::VARCHAR,
        'total_capital_ratio': total_capital_ratio::VARCHAR, 'lcr_ratio': lcr_ratio::VARCHAR,
        'nsfr_ratio': nsfr_ratio::VARCHAR, 'mlh_ratio': mlh_ratio::VARCHAR, 'capital_framework': capital_framework
    }
FROM stage_bank_quarterly JOIN (SELECT row_id, loaded_at FROM raw_bank_quarterly) USING (row_id)
