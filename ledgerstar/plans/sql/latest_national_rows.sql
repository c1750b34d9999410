WITH named AS (
    SELECT *
    FROM national_cells
    JOIN (VALUES
        ('mm_target', 'cash_rate_target_pct', 1), ('mm_interbank', 'interbank_cash_rate_pct', 2),
        ('mm_bill_3m', 'bank_bill_3m_pct', 3), ('index_all', 'cpi_index', 1), ('yoy_all', 'cpi_yoy_pct', 2),
        ('mom_all', 'cpi_mom_pct', 3), ('qoq_all', 'cpi_qoq_pct', 2)
    ) AS metrics(series, metric, metric_no) USING (series)
    WHERE day IS NOT NULL
), positions AS (
    SELECT source, row_no, row_number() OVER (
        PARTITION BY source
        ORDER BY day DESC, max(number) FILTER (metric_no = 1) DESC NULLS LAST,
            max(number) FILTER (metric_no = 2) DESC NULLS LAST, max(number) FILTER (metric_no = 3) DESC NULLS LAST
    ) AS position
    FROM named
    GROUP BY source, row_no, day
)
SELECT source AS table_name, position::INT AS position, metric, day AS source_date, number AS value
FROM named JOIN positions USING (source, row_no)
WHERE position <= 5
