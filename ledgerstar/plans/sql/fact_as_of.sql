SELECT * EXCLUDE (snapshot) FROM monthly_snapshots WHERE snapshot = 'pinned'
