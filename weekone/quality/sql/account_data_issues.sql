-- Each account with the first issue that applies to its account data.
WITH held AS (
  SELECT
    account_id,
    count(*) AS account_rows,
    count(DISTINCT (date_open, original_credit_limit)) AS versions,
    min(date_open) AS first_open,
    max(date_open) AS last_open,
    max(original_credit_limit) AS max_limit
  FROM card_accounts
  GROUP BY account_id
),
used AS (SELECT account_id, count(*) AS ledger_rows FROM card_transactions GROUP BY account_id)
SELECT
  account_id,
  CASE
    WHEN versions IS NULL THEN 'missing'
    WHEN versions > 1 THEN 'conflicting'
    WHEN account_rows > 1 THEN 'repeated'
    WHEN first_open IS NULL THEN 'no_open_date'
    WHEN max_limit IS NULL OR max_limit <= 0 THEN 'no_positive_limit'
  END AS issue,
  coalesce(account_rows, 0) AS account_rows,
  coalesce(ledger_rows, 0) AS ledger_rows,
  first_open, last_open, max_limit
FROM held FULL JOIN used USING (account_id)
WHERE account_id IS NOT NULL AND issue IS NOT NULL
