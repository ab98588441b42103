-- First-week debits and outcomes by merchant code.
-- uses: first_week_transactions, watch_list
SELECT
  merchant_category_code,
  merchant_category_code IN (FROM watch_list) AS on_watch_list,
  count(account_id) AS debit_rows,
  count(*) FILTER (tran_group = 'Cash Advance Amount') AS cash_rows,
  count(DISTINCT account_id) AS accounts,
  count(DISTINCT account_id) FILTER (went_bad IS NOT NULL) AS labelled_accounts,
  count(DISTINCT account_id) FILTER (went_bad) AS bad_accounts,
  bad_accounts / nullif(labelled_accounts, 0) AS bad_rate
FROM (
  SELECT * FROM first_week_transactions
  WHERE debit_credit_indicator = 'D' AND merchant_category_code IS NOT NULL
  UNION ALL BY NAME
  SELECT * FROM watch_list
)
LEFT JOIN account_outcomes USING (account_id)
GROUP BY merchant_category_code
