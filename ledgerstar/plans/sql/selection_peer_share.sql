WITH market AS (
    SELECT report_date, sum(assets_million) AS assets, sum(loans_million) AS loans, sum(deposits_million) AS deposits
    FROM fact_bank_monthly
    GROUP BY ALL
)
SELECT selection_id, report_date,
    sum(assets_million) / nullif(max(assets), 0) AS assets_share,
    sum(loans_million) / nullif(max(loans), 0) AS loans_share,
    sum(deposits_million) / nullif(max(deposits), 0) AS deposits_share
FROM report_selections
LEFT JOIN (SELECT * FROM closing_monthly_facts WHERE snapshot = 'current') USING (selection_id)
LEFT JOIN market USING (report_date)
GROUP BY ALL
