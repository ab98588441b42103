-- Totals of each account's distinct qualifying rows per day.
-- uses: qualifying_rows
SELECT
  account_id,
  transaction_date,
  count(*) AS qualifying_rows,
  CAST(sum(debit) AS DECIMAL(28, 2)) AS purchase_debits,
  CAST(sum(credit) AS DECIMAL(28, 2)) AS purchase_credits,
  count(*) FILTER (cash = 1) AS cash_debits,
  count(*) FILTER (cash = -1) AS cash_credits,
  count(*) FILTER (watch = 1) AS watch_debits
FROM (SELECT DISTINCT * FROM qualifying_rows)
GROUP BY account_id, transaction_date
