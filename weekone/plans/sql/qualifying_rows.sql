-- The rows that count as use of a card, with what each adds to the features.
-- uses: enriched_ledger, watch_list
SELECT
  *,
  coalesce(CASE WHEN tran_group = 'Purchases' AND debit_credit_indicator = 'D'
    THEN transaction_amount END, 0) AS debit,
  coalesce(CASE WHEN tran_group = 'Purchases' AND debit_credit_indicator = 'C'
    THEN transaction_amount END, 0) AS credit,
  CASE WHEN tran_group <> 'Cash Advance Amount' THEN 0
    WHEN debit_credit_indicator = 'D' THEN 1
    WHEN debit_credit_indicator = 'C' THEN -1 ELSE 0 END AS cash,
  CASE WHEN debit_credit_indicator = 'D' AND merchant_category_code IN (FROM watch_list)
    THEN 1 ELSE 0 END AS watch
FROM enriched_ledger
WHERE qualifying
