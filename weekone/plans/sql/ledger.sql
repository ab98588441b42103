-- The ledger under its working names.
SELECT
  account_id, transaction_date, transaction_amount,
  output_transaction_code_internal AS tran_code,
  transaction_category AS tran_cat_code,
  terms_balance AS tran_terms_bal,
  merchant_sic_class_code AS merchant_category_code,
  debit_credit_indicator, transaction_reference_number, transaction_id, time_post
FROM card_transactions
