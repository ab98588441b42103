-- The dates, limit and gross totals of every historical week.
-- uses: anchored_rows
SELECT
  account_id,
  first_date,
  anchor_date,
  early_open AS date_open,
  max(original_credit_limit) AS credit_limit,
  count(*) FILTER (transaction_date < anchor_date) AS rows_before_anchor,
  count(*) AS qualifying_rows,
  CAST(sum(debit) AS DECIMAL(28, 2)) AS purchase_debits,
  CAST(sum(credit) AS DECIMAL(28, 2)) AS purchase_credits,
  count(*) FILTER (cash = 1) AS cash_debits,
  count(*) FILTER (cash = -1) AS cash_credits,
  count(*) FILTER (watch = 1) AS watch_debits
FROM anchored_rows
WHERE transaction_date <= anchor_date + 6
GROUP BY account_id, first_date, anchor_date, early_open
