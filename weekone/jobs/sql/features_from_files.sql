-- The historical features with one input taken from a file: the QA extracts in place of the
-- ledger and accounts, or the next edition in place of the lookup.
-- uses: ledger, watch_list, qa_file_load, lookup_file_load
WITH grouped AS (
  SELECT 'qa' AS file_kind, q.* EXCLUDE (line_id), tran_group
  FROM qa_file_load q
  JOIN code_lookup c
    ON q.tran_code IS NOT DISTINCT FROM c.tran_code
    AND q.tran_cat_code IS NOT DISTINCT FROM c.tran_cat_code
    AND q.tran_terms_bal IS NOT DISTINCT FROM c.tran_terms_bal
  UNION ALL BY NAME
  SELECT 'lookup' AS file_kind, l.*, date_open, original_credit_limit, tran_group
  FROM ledger l
  LEFT JOIN card_accounts a ON l.account_id = a.account_id
  JOIN lookup_file_load c
    ON l.tran_code IS NOT DISTINCT FROM c.tran_code
    AND l.tran_cat_code IS NOT DISTINCT FROM c.tran_cat_code
    AND l.tran_terms_bal IS NOT DISTINCT FROM c.tran_terms_bal
),
anchored AS (
  SELECT
    *,
    CASE debit_credit_indicator WHEN 'D' THEN 1 WHEN 'C' THEN -1 ELSE 0 END AS side,
    CASE WHEN tran_group = 'Purchases' AND side <> 0 THEN transaction_amount END AS purchase,
    CASE WHEN tran_group = 'Cash Advance Amount' THEN side ELSE 0 END AS cash,
    CASE WHEN side = 1 AND merchant_category_code IN (FROM watch_list) THEN 1 ELSE 0 END AS watch,
    min(transaction_date) OVER account AS first_date,
    min(CASE WHEN early THEN date_open END) OVER account AS early_open,
    min(CASE WHEN early THEN transaction_date END) OVER account AS first_early
  FROM (SELECT *, transaction_date - date_open BETWEEN 0 AND 90 AS early FROM grouped)
  WHERE account_id IS NOT NULL AND transaction_date IS NOT NULL AND tran_group IN (
    'Purchases', 'Cash Advance Amount', 'Balance Transfer Amount', 'Convenience Check Amount'
  )
  WINDOW account AS (PARTITION BY file_kind, account_id)
)
SELECT
  file_kind,
  account_id,
  first_date + 6 AS seventh_tran_date,
  coalesce(first_early - early_open, 0) AS days_to_ftran,
  CAST(sum(coalesce(purchase, 0)) AS DECIMAL(18, 2)) AS fwamtprch,
  percent_of_limit(fwamtprch, max(original_credit_limit)) AS fwpctprchcl,
  CAST(sum(watch) AS BIGINT) AS fwmccnumth,
  CAST(sum(cash) AS BIGINT) AS fwnumcash,
  CAST(sum(watch + cash) AS BIGINT) AS fwnumthigh
FROM anchored
WHERE transaction_date <= coalesce(first_early, first_date) + 6
GROUP BY file_kind, account_id, first_date, first_early, early_open
