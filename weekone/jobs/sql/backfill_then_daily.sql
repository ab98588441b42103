-- A backfill, seven daily runs and one rerun, all appended.
-- uses: historical_snapshots, point_in_time_features
SELECT * EXCLUDE (as_of) FROM historical_snapshots WHERE as_of = DATE '2024-03-02'
UNION ALL
SELECT * FROM point_in_time_features
WHERE seventh_tran_date + 1 BETWEEN DATE '2024-03-03' AND DATE '2024-03-09'
UNION ALL
SELECT * FROM point_in_time_features WHERE seventh_tran_date + 1 = DATE '2024-03-08'
