-- Transaction ids on more than one row, by how their rows differ.
SELECT
  transaction_id,
  count(*) AS ledger_rows,
  count(DISTINCT t) AS versions,
  CASE
    WHEN versions = 1 THEN 'copy'
    WHEN count(DISTINCT (
      account_id, transaction_date, transaction_amount, output_transaction_code_internal,
      transaction_category, terms_balance, merchant_sic_class_code, debit_credit_indicator,
      transaction_reference_number
    )) = 1 THEN 'repost'
    ELSE 'conflict'
  END AS kind,
  min(time_post) AS first_post,
  max(time_post) AS last_post
FROM card_transactions t
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
HAVING count(*) > 1
