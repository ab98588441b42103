-- The rows of every historical week, with what each adds.
-- uses: anchored_rows
SELECT
  account_id, transaction_id, transaction_date, tran_group, merchant_category_code,
  debit_credit_indicator, anchor_date,
  CAST(transaction_date - anchor_date AS INTEGER) AS day_offset,
  CAST(debit + credit AS DECIMAL(18, 2)) AS purchase_amount,
  cash AS cash_count,
  watch AS watch_count
FROM anchored_rows
WHERE transaction_date <= anchor_date + 6
