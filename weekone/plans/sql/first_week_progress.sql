-- Each replayed week's features over its rows up to each of its days.
-- uses: replay_daily_features, qualifying_rows
WITH steps AS (
  SELECT account_id, seventh_tran_date, unnest([1, 2, 3, 4, 5, 6, 7]) AS day_number
  FROM replay_daily_features
)
SELECT
  account_id,
  seventh_tran_date,
  day_number,
  seventh_tran_date - 7 + day_number AS as_of_date,
  CAST(sum(debit - credit) AS DECIMAL(18, 2)) AS fwamtprch,
  percent_of_limit(fwamtprch, max(original_credit_limit)) AS fwpctprchcl,
  CAST(sum(watch) AS BIGINT) AS fwmccnumth,
  CAST(sum(cash) AS BIGINT) AS fwnumcash,
  CAST(sum(watch + cash) AS BIGINT) AS fwnumthigh
FROM steps
JOIN (SELECT DISTINCT * FROM qualifying_rows) USING (account_id)
WHERE transaction_date BETWEEN seventh_tran_date - 6 AND seventh_tran_date - 7 + day_number
GROUP BY account_id, seventh_tran_date, day_number
