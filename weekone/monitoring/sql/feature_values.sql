-- One row per account and historical feature, with the account's cohort and outcome.
-- uses: historical_features
SELECT
  account_id,
  seventh_tran_date,
  CAST(date_trunc('month', seventh_tran_date) AS DATE) AS month,
  went_bad,
  unnest(['days_to_ftran', 'fwamtprch', 'fwpctprchcl', 'fwmccnumth', 'fwnumcash', 'fwnumthigh'])
    AS feature,
  CAST(
    unnest([days_to_ftran, fwamtprch, fwpctprchcl, fwmccnumth, fwnumcash, fwnumthigh])
    AS DECIMAL(18, 2)
  ) AS value
FROM historical_features
LEFT JOIN account_outcomes USING (account_id)
