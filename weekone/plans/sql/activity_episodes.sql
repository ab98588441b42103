-- Each account's days of use, split at gaps of over 90 days.
-- uses: qualifying_rows
WITH gaps AS (
  SELECT *, transaction_date - lag(transaction_date) OVER by_date AS gap
  FROM (SELECT DISTINCT account_id, transaction_date FROM qualifying_rows)
  WINDOW by_date AS (PARTITION BY account_id ORDER BY transaction_date)
),
numbered AS (
  SELECT *, count(*) FILTER (gap IS NULL OR gap > 90) OVER by_date AS episode
  FROM gaps
  WINDOW by_date AS (PARTITION BY account_id ORDER BY transaction_date)
)
SELECT
  account_id,
  CAST(episode AS INTEGER) AS episode_number,
  min(transaction_date) AS first_date,
  max(transaction_date) AS last_date,
  count(*) AS active_days,
  CAST(max(gap) FILTER (gap > 90) AS INTEGER) AS gap_days,
  coalesce(min(transaction_date) <= max(last_open) + 90, false) AS within_age_limit
FROM numbered
LEFT JOIN (SELECT account_id, max(date_open) AS last_open FROM card_accounts GROUP BY account_id)
  USING (account_id)
GROUP BY account_id, episode
