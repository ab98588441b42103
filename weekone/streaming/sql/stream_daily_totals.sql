-- Totals of the dated ledger rows per day and group.
-- uses: ledger, watch_list
SELECT
  transaction_date,
  tran_group,
  count(*) AS ledger_rows,
  CAST(coalesce(sum(transaction_amount) FILTER (debit_credit_indicator = 'D'), 0)
    AS DECIMAL(28, 2)) AS debit_amount,
  CAST(coalesce(sum(transaction_amount) FILTER (debit_credit_indicator = 'C'), 0)
    AS DECIMAL(28, 2)) AS credit_amount,
  count(*) FILTER (debit_credit_indicator = 'D' AND merchant_category_code IN (FROM watch_list))
    AS watch_debits
FROM ledger l
LEFT JOIN (SELECT DISTINCT * FROM code_lookup) c
  ON l.tran_code IS NOT DISTINCT FROM c.tran_code
  AND l.tran_cat_code IS NOT DISTINCT FROM c.tran_cat_code
  AND l.tran_terms_bal IS NOT DISTINCT FROM c.tran_terms_bal
WHERE transaction_date IS NOT NULL
GROUP BY transaction_date, tran_group
