-- Closing assets, their annual growth and the loan-to-deposit ratio per saved selection and snapshot.
WITH closing AS (
    SELECT selection_id, snapshot, report_date, sum(assets_million) AS assets,
        sum(loans_million) / nullif(sum(deposits_million), 0) AS loan_to_deposit,
        last_day(make_date(year(report_date) - 1, month(report_date), 1)) AS prior_date
    FROM closing_monthly_facts
    GROUP BY ALL
), history AS (
    SELECT selection_id, snapshot, report_date AS prior_date, sum(assets_million) AS prior
    FROM selected_banks JOIN monthly_snapshots USING (bank_code)
    WHERE year(report_date) BETWEEN 2013 AND 2026
    GROUP BY ALL
)
SELECT selection_id, snapshot, report_date, (assets * 0.001)::DECIMAL(30, 7) AS total_assets, loan_to_deposit,
    prior_date, (prior * 0.001)::DECIMAL(30, 7) AS prior_assets, (assets - prior) / nullif(prior, 0) AS assets_yoy
FROM closing LEFT JOIN history USING (selection_id, snapshot, prior_date)
