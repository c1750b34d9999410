SELECT report_date, measure, count(value) AS bank_count, min(value) AS lowest, max(value) AS highest,
    ((highest::DECIMAL(30, 6) - lowest) * 100)::DECIMAL(20, 4) AS range_points
FROM published_ratios
GROUP BY report_date, measure
