-- The rows that the QA extracts and the tables hold a different number of times.
-- uses: ledger, qa_file_load
SELECT
  account_id, transaction_date, transaction_amount, date_open, original_credit_limit,
  tran_code, tran_cat_code, tran_terms_bal, merchant_category_code,
  nullif(debit_credit_indicator, '') AS debit_credit_indicator,
  count(line_id) AS file_rows,
  count(*) - count(line_id) AS ledger_rows
FROM (
  SELECT * FROM qa_file_load
  UNION ALL BY NAME
  SELECT * FROM ledger LEFT JOIN card_accounts USING (account_id)
)
WHERE account_id IN (SELECT account_id FROM qa_file_load)
GROUP BY ALL
HAVING file_rows <> ledger_rows
