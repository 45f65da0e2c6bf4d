SELECT * FROM activity_log WHERE page IN ('Upgrade', 'Submit Upg', 'Downgrade', 'Submit Dow')
