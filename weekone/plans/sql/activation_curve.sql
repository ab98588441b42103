-- By opening month and age, the accounts observed for that long and those of them in use.
-- uses: qualifying_rows
WITH opened AS (
  SELECT account_id, min(date_open) AS opening
  FROM card_accounts
  WHERE account_id IS NOT NULL AND date_open IS NOT NULL
  GROUP BY account_id
),
waits AS (
  SELECT opening, min(transaction_date) - opening AS wait
  FROM opened o
  LEFT JOIN qualifying_rows q ON q.account_id = o.account_id AND transaction_date >= opening
  GROUP BY o.account_id, opening
)
SELECT
  CAST(date_trunc('month', opening) AS DATE) AS open_month,
  age_days,
  count(*) AS observed,
  count(*) FILTER (wait <= age_days) AS activated,
  activated / observed AS activated_share
FROM (SELECT *, CAST(unnest(range(91)) AS INTEGER) AS age_days FROM waits)
WHERE opening + age_days <= DATE '2024-06-30'
GROUP BY open_month, age_days
