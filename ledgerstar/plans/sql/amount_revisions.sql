-- Every amount of the monthly fact with its change since the pinned snapshot; null if its key is new.
WITH amounts AS (SELECT * FROM monthly_snapshots UNPIVOT (amount FOR metric IN (COLUMNS('_million$'))))
SELECT bank_code, report_date, metric, n.amount - o.amount AS revision
FROM (SELECT * FROM amounts WHERE snapshot = 'current') n
LEFT JOIN (SELECT * FROM amounts WHERE snapshot = 'pinned') o USING (bank_code, report_date, metric)
