-- The signs of debit and credit amounts, by month and group.
-- uses: ledger
SELECT
  CAST(date_trunc('month', transaction_date) AS DATE) AS month,
  tran_group,
  debit_credit_indicator,
  count(*) FILTER (transaction_amount > 0) AS positive_rows,
  count(*) FILTER (transaction_amount < 0) AS negative_rows,
  count(*) FILTER (transaction_amount = 0) AS zero_rows,
  count(*) FILTER (transaction_amount IS NULL) AS null_rows,
  CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(28, 2)) AS signed_amount,
  CAST(coalesce(sum(abs(transaction_amount)), 0) AS DECIMAL(28, 2)) AS absolute_amount
FROM ledger l
LEFT JOIN (SELECT DISTINCT * FROM code_lookup) c
  ON l.tran_code IS NOT DISTINCT FROM c.tran_code
  AND l.tran_cat_code IS NOT DISTINCT FROM c.tran_cat_code
  AND l.tran_terms_bal IS NOT DISTINCT FROM c.tran_terms_bal
WHERE debit_credit_indicator IN ('D', 'C')
GROUP BY month, tran_group, debit_credit_indicator
