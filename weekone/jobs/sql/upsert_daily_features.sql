-- Each account's row from the latest-dated run that emitted it.
-- uses: historical_snapshots, point_in_time_features
SELECT * FROM (
  SELECT * EXCLUDE (as_of), 'historical' AS source, as_of AS run_date
  FROM historical_snapshots
  WHERE as_of = DATE '2024-03-02'
  UNION ALL
  SELECT *, 'daily', seventh_tran_date + 1
  FROM point_in_time_features
  WHERE seventh_tran_date + 1 BETWEEN DATE '2024-03-07' AND DATE '2024-03-09'
)
QUALIFY run_date = max(run_date) OVER (PARTITION BY account_id)
