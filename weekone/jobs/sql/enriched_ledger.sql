-- Every ledger row beside each of its account rows and lookup rows.
-- uses: ledger
SELECT
  l.account_id, transaction_date, transaction_amount, date_open, original_credit_limit,
  l.tran_code, l.tran_cat_code, l.tran_terms_bal, merchant_category_code, debit_credit_indicator,
  transaction_reference_number, transaction_id, time_post, tran_group,
  CAST(transaction_date - date_open AS INTEGER) AS age_days,
  coalesce(
    l.account_id IS NOT NULL AND transaction_date IS NOT NULL AND tran_group IN (
      'Purchases', 'Cash Advance Amount', 'Balance Transfer Amount', 'Convenience Check Amount'
    ),
    false
  ) AS qualifying
FROM ledger l
LEFT JOIN card_accounts a ON l.account_id = a.account_id
LEFT JOIN code_lookup c
  ON l.tran_code IS NOT DISTINCT FROM c.tran_code
  AND l.tran_cat_code IS NOT DISTINCT FROM c.tran_cat_code
  AND l.tran_terms_bal IS NOT DISTINCT FROM c.tran_terms_bal
