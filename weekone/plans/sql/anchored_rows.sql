-- Qualifying rows with the landmarks of their account's whole history.
-- uses: qualifying_rows
SELECT
  *,
  min(transaction_date) OVER account AS first_date,
  min(CASE WHEN age_days BETWEEN 0 AND 90 THEN date_open END) OVER account AS early_open,
  coalesce(
    min(CASE WHEN age_days BETWEEN 0 AND 90 THEN transaction_date END) OVER account,
    min(transaction_date) OVER account
  ) AS anchor_date
FROM qualifying_rows
WINDOW account AS (PARTITION BY account_id)
