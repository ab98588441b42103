-- Monthly totals of the rows at each stage of the historical job.
-- uses: enriched_ledger, anchored_rows
SELECT
  stage,
  CAST(date_trunc('month', transaction_date) AS DATE) AS month,
  count(*) AS row_count,
  count(DISTINCT account_id) AS accounts,
  CAST(coalesce(sum(transaction_amount), 0) AS DECIMAL(28, 2)) AS total_amount
FROM (
  SELECT 'ledger' AS stage, * FROM ledger
  UNION ALL BY NAME
  SELECT 'with_accounts' AS stage, * FROM ledger LEFT JOIN card_accounts USING (account_id)
  UNION ALL BY NAME
  SELECT 'with_groups' AS stage, * FROM enriched_ledger
  UNION ALL BY NAME
  SELECT 'qualifying' AS stage, * FROM anchored_rows
  UNION ALL BY NAME
  SELECT 'first_week' AS stage, * FROM anchored_rows WHERE transaction_date <= anchor_date + 6
)
GROUP BY stage, month
