-- The daily rows on which the ledger as posted and the complete ledger disagree.
-- uses: point_in_time_features, replay_daily_features
SELECT
  account_id,
  seventh_tran_date,
  CASE WHEN s.fwamtprch IS NULL THEN 'missed' WHEN f.fwamtprch IS NULL THEN 'withdrawn'
    ELSE 'changed' END AS status,
  s.fwamtprch AS served_fwamtprch,
  f.fwamtprch AS final_fwamtprch,
  s.fwnumthigh AS served_fwnumthigh,
  f.fwnumthigh AS final_fwnumthigh
FROM (FROM point_in_time_features EXCEPT FROM replay_daily_features) s
FULL JOIN (FROM replay_daily_features EXCEPT FROM point_in_time_features) f
  USING (account_id, seventh_tran_date)
