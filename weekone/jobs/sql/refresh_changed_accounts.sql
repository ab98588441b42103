-- The complete historical features, compared with those stored on 2024-03-06.
-- uses: historical_features, historical_snapshots
WITH stored AS (SELECT * EXCLUDE (as_of) FROM historical_snapshots WHERE as_of = DATE '2024-03-06')
SELECT
  h.*,
  CASE WHEN s.account_id IS NULL THEN 'inserted' WHEN h = s THEN 'unchanged' ELSE 'updated' END
    AS change
FROM historical_features h
LEFT JOIN stored s ON h.account_id = s.account_id
