-- Each historical row against its account's earliest daily row.
-- uses: historical_features, replay_daily_features
WITH earliest AS (
  SELECT *, count(*) OVER (PARTITION BY account_id) AS daily_rows
  FROM replay_daily_features
  QUALIFY row_number() OVER (PARTITION BY account_id ORDER BY seventh_tran_date) = 1
),
compared AS (
  SELECT
    account_id,
    daily_rows,
    concat_ws(
      ',',
      CASE WHEN h.seventh_tran_date <> d.seventh_tran_date THEN 'seventh_tran_date' END,
      CASE WHEN h.days_to_ftran <> d.days_to_ftran THEN 'days_to_ftran' END,
      CASE WHEN h.fwamtprch <> d.fwamtprch THEN 'fwamtprch' END,
      CASE WHEN h.fwpctprchcl <> d.fwpctprchcl THEN 'fwpctprchcl' END,
      CASE WHEN h.fwmccnumth <> d.fwmccnumth THEN 'fwmccnumth' END,
      CASE WHEN h.fwnumcash <> d.fwnumcash THEN 'fwnumcash' END,
      CASE WHEN h.fwnumthigh <> d.fwnumthigh THEN 'fwnumthigh' END
    ) AS differing_columns,
    CAST(d.fwamtprch - h.fwamtprch AS DECIMAL(18, 2)) AS amount_gap,
    d.fwnumthigh - h.fwnumthigh AS count_gap
  FROM historical_features h
  JOIN earliest d USING (account_id)
)
SELECT
  account_id,
  coalesce(c.daily_rows, 0) AS daily_rows,
  CASE WHEN c.daily_rows IS NULL THEN 'historical_only'
    WHEN differing_columns = '' THEN 'same' ELSE 'different' END AS status,
  differing_columns, amount_gap, count_gap
FROM historical_features
LEFT JOIN compared c USING (account_id)
