-- Ledger rows by month and days from transaction to posting.
SELECT
  *,
  sum(ledger_rows) OVER (PARTITION BY month ORDER BY delay_days)
    / sum(ledger_rows) OVER (PARTITION BY month) AS cumulative_share
FROM (
  SELECT
    CAST(date_trunc('month', transaction_date) AS DATE) AS month,
    CAST(CAST(time_post AS DATE) - transaction_date AS INTEGER) AS delay_days,
    count(*) AS ledger_rows,
    count(DISTINCT account_id) AS accounts
  FROM card_transactions
  WHERE transaction_date IS NOT NULL AND time_post IS NOT NULL
  GROUP BY month, delay_days
)
