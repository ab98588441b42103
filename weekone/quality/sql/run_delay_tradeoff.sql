-- Every daily run computed afresh for each wait, and compared with the complete ledger's rows.
-- uses: qualifying_rows, replay_daily_features
WITH waits AS (SELECT unnest([0, 1, 2, 3, 7, 14, 30]) AS wait_days),
distinct_rows AS (SELECT DISTINCT * FROM qualifying_rows),
candidates AS (
  SELECT *, unnest((SELECT list(wait_days) FROM waits)) AS wait_days
  FROM (SELECT DISTINCT account_id, transaction_date + 7 AS run_date FROM distinct_rows)
  WHERE run_date BETWEEN DATE '2023-07-02' AND DATE '2024-07-01'
),
served AS (
  SELECT
    wait_days,
    r.account_id,
    run_date - 1 AS seventh_tran_date,
    [
      coalesce(min(transaction_date) - min(date_open) FILTER (age_days BETWEEN 0 AND 90), 0),
      sum(debit - credit), sum(watch), sum(cash)
    ] AS served
  FROM candidates c
  JOIN distinct_rows r
    ON r.account_id = c.account_id AND transaction_date BETWEEN run_date - 97 AND run_date - 1
  WHERE time_post IS NULL OR time_post < run_date + wait_days
  GROUP BY wait_days, run_date, r.account_id
  HAVING min(transaction_date) = run_date - 7 AND bool_or(age_days <= 90)
),
complete AS (
  SELECT
    unnest((SELECT list(wait_days) FROM waits)) AS wait_days,
    account_id,
    seventh_tran_date,
    [days_to_ftran, fwamtprch, fwmccnumth, fwnumcash] AS complete
  FROM replay_daily_features
)
SELECT
  wait_days,
  count(*) FILTER (served = complete) AS correct_rows,
  count(*) FILTER (served <> complete) AS changed_rows,
  count(complete) FILTER (served IS NULL) AS missed_rows,
  count(served) FILTER (complete IS NULL) AS withdrawn_rows,
  correct_rows / nullif(count(account_id), 0) AS correct_share
FROM waits
LEFT JOIN (FROM served FULL JOIN complete USING (wait_days, account_id, seventh_tran_date))
  USING (wait_days)
GROUP BY wait_days
