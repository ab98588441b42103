-- First-week features of every account, from its whole history.
-- uses: anchored_rows
SELECT
  account_id,
  first_date + 6 AS seventh_tran_date,
  coalesce(anchor_date - early_open, 0) AS days_to_ftran,
  CAST(sum(debit + credit) AS DECIMAL(18, 2)) AS fwamtprch,
  percent_of_limit(fwamtprch, max(original_credit_limit)) AS fwpctprchcl,
  CAST(sum(watch) AS BIGINT) AS fwmccnumth,
  CAST(sum(cash) AS BIGINT) AS fwnumcash,
  CAST(sum(watch + cash) AS BIGINT) AS fwnumthigh
FROM anchored_rows
WHERE transaction_date <= anchor_date + 6
GROUP BY account_id, first_date, anchor_date, early_open
