-- Both jobs' rows for the accounts below the trial's cap.
-- uses: historical_features, daily_features
SELECT 'historical' AS job, * FROM historical_features WHERE account_id < 200
UNION ALL
SELECT 'daily' AS job, * FROM daily_features WHERE account_id < 200
