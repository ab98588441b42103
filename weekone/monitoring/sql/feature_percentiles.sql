-- Each account's cumulative share on each feature.
-- uses: historical_features
SELECT
  account_id,
  cume_dist() OVER (ORDER BY days_to_ftran) AS days_to_ftran_share,
  cume_dist() OVER (ORDER BY fwamtprch) AS fwamtprch_share,
  cume_dist() OVER (ORDER BY fwpctprchcl) AS fwpctprchcl_share,
  cume_dist() OVER (ORDER BY fwmccnumth) AS fwmccnumth_share,
  cume_dist() OVER (ORDER BY fwnumcash) AS fwnumcash_share,
  cume_dist() OVER (ORDER BY fwnumthigh) AS fwnumthigh_share
FROM historical_features
