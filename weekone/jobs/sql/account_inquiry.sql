-- The distinct ledger rows of the accounts that the run of 2024-03-08 sends to review.
-- uses: ledger, review_queue
SELECT
  history.*,
  CASE
    WHEN transaction_date IS NULL THEN 'undated'
    WHEN NOT EXISTS (
      FROM code_lookup AS codes
      WHERE codes.tran_code IS NOT DISTINCT FROM history.tran_code
        AND codes.tran_cat_code IS NOT DISTINCT FROM history.tran_cat_code
        AND codes.tran_terms_bal IS NOT DISTINCT FROM history.tran_terms_bal
        AND tran_group IN (
          'Purchases', 'Cash Advance Amount', 'Balance Transfer Amount', 'Convenience Check Amount'
        )
    ) THEN 'not_qualifying'
    WHEN DATE '2024-03-08' - transaction_date > 97 THEN 'before_lookback'
    WHEN transaction_date >= DATE '2024-03-08' THEN 'after_lookback'
    ELSE 'in_lookback'
  END AS role
FROM (
  SELECT *, count(*) AS copies
  FROM ledger
  WHERE account_id IN (SELECT account_id FROM review_queue WHERE seventh_tran_date = '2024-03-07')
  GROUP BY ALL
) AS history
