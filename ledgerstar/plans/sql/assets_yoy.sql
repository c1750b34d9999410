SELECT selection_id, report_date, total_assets, prior_date, prior_assets, assets_yoy
FROM report_selections LEFT JOIN (SELECT * FROM headline_measures WHERE snapshot = 'current') USING (selection_id)
