SELECT * EXCLUDE (snapshot) FROM quarterly_snapshots WHERE snapshot = 'current'
