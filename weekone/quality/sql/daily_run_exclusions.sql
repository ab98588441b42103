-- Every account in the look-back of 2024-03-08, with the first reason that leaves it out.
-- uses: enriched_ledger
SELECT
  account_id,
  min(transaction_date) FILTER (qualifying) AS first_date,
  CASE
    WHEN first_date IS NULL THEN 'no_qualifying_rows'
    WHEN first_date < DATE '2024-03-01' THEN 'week_ended_earlier'
    WHEN first_date > DATE '2024-03-01' THEN 'week_open'
    WHEN max(date_open) IS NULL THEN 'no_open_date'
    WHEN first_date > max(date_open) + 90 THEN 'too_old'
    ELSE 'emitted'
  END AS outcome
FROM enriched_ledger
WHERE account_id IS NOT NULL AND transaction_date BETWEEN DATE '2023-12-02' AND DATE '2024-03-07'
GROUP BY account_id
