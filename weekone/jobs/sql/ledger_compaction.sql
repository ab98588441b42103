-- The ledger without the copies that were dated before March 2024 and posted before 2024-03-02.
-- uses: ledger
WITH marked AS (
  SELECT
    *,
    coalesce(transaction_date < '2024-03-01', false)
      AND coalesce(time_post < '2024-03-02', true) AS compacted
  FROM ledger
)
SELECT DISTINCT * EXCLUDE (compacted) FROM marked WHERE compacted
UNION ALL
SELECT * EXCLUDE (compacted) FROM marked WHERE NOT compacted
