-- Ledger rows and their amount by the combination of checks that they fail.
-- uses: ledger
SELECT
  CASE WHEN failed = '' THEN 'ok' ELSE failed END AS failed_checks,
  count(*) AS ledger_rows,
  CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM (
  SELECT
    transaction_amount,
    concat_ws(
      ',',
      CASE WHEN account_id IS NULL THEN 'no_account_id' END,
      CASE WHEN transaction_date IS NULL THEN 'no_date' END,
      CASE WHEN transaction_amount IS NULL THEN 'no_amount' END,
      CASE WHEN coalesce(debit_credit_indicator, '') NOT IN ('D', 'C') THEN 'bad_indicator' END,
      CASE WHEN account_id IS NOT NULL
        AND NOT EXISTS (FROM card_accounts a WHERE a.account_id = l.account_id)
        THEN 'unknown_account' END,
      CASE WHEN NOT EXISTS (
        FROM code_lookup c
        WHERE l.tran_code IS NOT DISTINCT FROM c.tran_code
          AND l.tran_cat_code IS NOT DISTINCT FROM c.tran_cat_code
          AND l.tran_terms_bal IS NOT DISTINCT FROM c.tran_terms_bal
      ) THEN 'unknown_codes' END,
      CASE WHEN transaction_date
        < (SELECT min(date_open) FROM card_accounts a WHERE a.account_id = l.account_id)
        THEN 'before_opening' END
    ) AS failed
  FROM ledger l
)
GROUP BY failed
