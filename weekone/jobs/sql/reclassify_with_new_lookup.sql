-- The differences between the historical features under the two editions of the lookup.
-- uses: historical_features, features_from_files
WITH revised AS (SELECT * EXCLUDE (file_kind) FROM features_from_files WHERE file_kind = 'lookup')
SELECT
  *,
  CASE WHEN account_id IN (SELECT account_id FROM historical_features)
    THEN 'updated' ELSE 'inserted' END AS change
FROM (FROM revised EXCEPT FROM historical_features)
UNION ALL
SELECT *, 'deleted' FROM historical_features ANTI JOIN revised USING (account_id)
