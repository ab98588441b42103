-- The ten riskiest accounts of each daily cohort.
-- uses: replay_daily_features
SELECT
  seventh_tran_date,
  CAST(row_number() OVER (
    PARTITION BY seventh_tran_date ORDER BY fwnumthigh DESC, fwpctprchcl DESC, account_id
  ) AS INTEGER) AS queue_position,
  account_id, fwnumthigh, fwpctprchcl, fwamtprch,
  count(*) OVER (PARTITION BY seventh_tran_date) AS cohort_accounts
FROM replay_daily_features
QUALIFY queue_position <= 10
