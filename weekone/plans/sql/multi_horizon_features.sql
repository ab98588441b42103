-- The historical week features over five observation periods.
-- uses: anchored_rows
SELECT
  account_id,
  horizon_days,
  anchor_date + (horizon_days - 1) AS end_date,
  CAST(sum(debit + credit) AS DECIMAL(18, 2)) AS fwamtprch,
  percent_of_limit(fwamtprch, max(original_credit_limit)) AS fwpctprchcl,
  CAST(sum(watch) AS BIGINT) AS fwmccnumth,
  CAST(sum(cash) AS BIGINT) AS fwnumcash,
  CAST(sum(watch + cash) AS BIGINT) AS fwnumthigh
FROM (SELECT *, unnest([7, 14, 30, 60, 90]) AS horizon_days FROM anchored_rows)
WHERE transaction_date < anchor_date + horizon_days
GROUP BY account_id, horizon_days, anchor_date
