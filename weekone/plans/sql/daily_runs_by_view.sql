-- Every daily run from its own look-back, over three views of the ledger: complete, as posted
-- before the run date, and without rows that were posted over three days late.
-- uses: qualifying_rows
WITH distinct_rows AS (SELECT DISTINCT * FROM qualifying_rows),
candidates AS (
  SELECT *, unnest(['complete', 'as_posted', 'in_time']) AS ledger_view
  FROM (SELECT DISTINCT account_id, transaction_date + 7 AS run_date FROM distinct_rows)
)
SELECT
  ledger_view,
  run_date,
  r.account_id,
  run_date - 1 AS seventh_tran_date,
  coalesce(min(transaction_date) - min(CASE WHEN age_days BETWEEN 0 AND 90 THEN date_open END), 0)
    AS days_to_ftran,
  CAST(sum(debit - credit) AS DECIMAL(18, 2)) AS fwamtprch,
  percent_of_limit(fwamtprch, max(original_credit_limit)) AS fwpctprchcl,
  CAST(sum(watch) AS BIGINT) AS fwmccnumth,
  CAST(sum(cash) AS BIGINT) AS fwnumcash,
  CAST(sum(watch + cash) AS BIGINT) AS fwnumthigh
FROM candidates c
JOIN distinct_rows r
  ON r.account_id = c.account_id AND transaction_date BETWEEN run_date - 97 AND run_date - 1
WHERE CASE ledger_view
  WHEN 'as_posted' THEN time_post IS NULL OR time_post < run_date
  WHEN 'in_time' THEN CAST(time_post AS DATE) <= transaction_date + 3
  ELSE true END
GROUP BY ledger_view, run_date, r.account_id
HAVING min(transaction_date) = run_date - 7 AND bool_or(age_days <= 90)
