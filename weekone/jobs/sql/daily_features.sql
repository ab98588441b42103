-- The rows of the daily run of 2024-03-08.
-- uses: qualifying_rows
SELECT
  account_id,
  DATE '2024-03-07' AS seventh_tran_date,
  coalesce(min(transaction_date) - min(CASE WHEN age_days BETWEEN 0 AND 90 THEN date_open END), 0)
    AS days_to_ftran,
  CAST(sum(debit - credit) AS DECIMAL(18, 2)) AS fwamtprch,
  percent_of_limit(fwamtprch, max(original_credit_limit)) AS fwpctprchcl,
  CAST(sum(watch) AS BIGINT) AS fwmccnumth,
  CAST(sum(cash) AS BIGINT) AS fwnumcash,
  CAST(sum(watch + cash) AS BIGINT) AS fwnumthigh
FROM (SELECT DISTINCT * FROM qualifying_rows)
WHERE transaction_date BETWEEN DATE '2023-12-02' AND DATE '2024-03-07'
GROUP BY account_id
HAVING min(transaction_date) = DATE '2024-03-01' AND bool_or(age_days <= 90)
