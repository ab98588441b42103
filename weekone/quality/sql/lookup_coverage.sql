-- Every code triple of the ledger or the lookup, with its rows in each.
-- uses: ledger
WITH used AS (
  SELECT tran_code, tran_cat_code, tran_terms_bal, count(*) AS n, sum(transaction_amount) AS amount
  FROM ledger
  GROUP BY ALL
),
listed AS (
  SELECT
    tran_code, tran_cat_code, tran_terms_bal, count(*) AS n, count(DISTINCT [tran_group]) AS kinds
  FROM code_lookup
  GROUP BY ALL
)
SELECT
  coalesce(u.tran_code, c.tran_code) AS tran_code,
  coalesce(u.tran_cat_code, c.tran_cat_code) AS tran_cat_code,
  coalesce(u.tran_terms_bal, c.tran_terms_bal) AS tran_terms_bal,
  coalesce(u.n, 0) AS ledger_rows,
  CAST(coalesce(amount, 0) AS DECIMAL(28, 2)) AS total_amount,
  coalesce(c.n, 0) AS lookup_rows,
  coalesce(kinds, 0) AS group_count,
  CASE
    WHEN c.n IS NULL THEN 'unmatched'
    WHEN kinds > 1 THEN 'ambiguous'
    WHEN c.n > 1 THEN 'repeated'
    WHEN u.n IS NULL THEN 'unused'
    ELSE 'ok'
  END AS status
FROM used u
FULL JOIN listed c
  ON u.tran_code IS NOT DISTINCT FROM c.tran_code
  AND u.tran_cat_code IS NOT DISTINCT FROM c.tran_cat_code
  AND u.tran_terms_bal IS NOT DISTINCT FROM c.tran_terms_bal
