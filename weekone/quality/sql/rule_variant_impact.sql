-- The historical features computed six times, each with at most one rule changed.
-- uses: ledger, watch_list
WITH variants AS (
  SELECT unnest([
    'baseline', 'credits_subtracted', 'fixed_anchor', 'distinct_rows', 'distinct_lookup', 'age_gate'
  ]) AS variant
),
joined AS (
  SELECT
    l.account_id, transaction_date, transaction_amount, date_open, original_credit_limit,
    merchant_category_code, tran_group,
    CASE debit_credit_indicator WHEN 'D' THEN 1 WHEN 'C' THEN -1 ELSE 0 END AS side,
    transaction_date - date_open BETWEEN 0 AND 90 AS early,
    l.nth > 1 OR coalesce(a.nth, 1) > 1 AS copied_row,
    c.nth > 1 AS copied_lookup,
    unnest((SELECT list(variant) FROM variants)) AS variant
  FROM (SELECT *, row_number() OVER (PARTITION BY t) AS nth FROM ledger t) l
  LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY t) AS nth FROM card_accounts t) a
    ON l.account_id = a.account_id
  JOIN (SELECT *, row_number() OVER (PARTITION BY t) AS nth FROM code_lookup t) c
    ON l.tran_code IS NOT DISTINCT FROM c.tran_code
    AND l.tran_cat_code IS NOT DISTINCT FROM c.tran_cat_code
    AND l.tran_terms_bal IS NOT DISTINCT FROM c.tran_terms_bal
  WHERE l.account_id IS NOT NULL AND transaction_date IS NOT NULL AND tran_group IN (
    'Purchases', 'Cash Advance Amount', 'Balance Transfer Amount', 'Convenience Check Amount'
  )
),
anchored AS (
  SELECT
    *,
    CASE WHEN tran_group = 'Purchases' THEN transaction_amount END
      * CASE WHEN variant = 'credits_subtracted' THEN side ELSE abs(side) END AS purchase,
    CASE WHEN tran_group = 'Cash Advance Amount' THEN side ELSE 0 END AS cash,
    CASE WHEN side = 1 AND merchant_category_code IN (FROM watch_list) THEN 1 ELSE 0 END AS watch,
    min(transaction_date) OVER account AS first_date,
    min(CASE WHEN early THEN date_open END) OVER account AS early_open,
    coalesce(
      min(CASE WHEN early AND variant <> 'fixed_anchor' THEN transaction_date END) OVER account,
      min(transaction_date) OVER account
    ) AS anchor_date,
    bool_or(transaction_date <= date_open + 90) OVER account AS young
  FROM joined
  WHERE NOT (variant = 'distinct_rows' AND copied_row)
    AND NOT (variant = 'distinct_lookup' AND copied_lookup)
  WINDOW account AS (PARTITION BY variant, account_id)
),
computed AS (
  SELECT
    variant,
    account_id,
    first_date + 6 AS seventh_tran_date,
    coalesce(anchor_date - early_open, 0) AS days_to_ftran,
    CAST(sum(coalesce(purchase, 0)) AS DECIMAL(18, 2)) AS fwamtprch,
    percent_of_limit(fwamtprch, max(original_credit_limit)) AS fwpctprchcl,
    CAST(sum(watch) AS BIGINT) AS fwmccnumth,
    CAST(sum(cash) AS BIGINT) AS fwnumcash,
    CAST(sum(watch + cash) AS BIGINT) AS fwnumthigh
  FROM anchored
  WHERE transaction_date <= anchor_date + 6 AND (young OR variant <> 'age_gate')
  GROUP BY variant, account_id, first_date, anchor_date, early_open
),
baseline AS (SELECT * EXCLUDE (variant), true AS same FROM computed WHERE variant = 'baseline')
SELECT
  variant,
  count(account_id) AS accounts,
  (SELECT count(*) FROM baseline) - count(same) AS changed_accounts,
  CAST(coalesce(sum(fwamtprch), 0) AS DECIMAL(28, 2)) AS total_fwamtprch,
  CAST(coalesce(sum(fwnumthigh), 0) AS BIGINT) AS total_fwnumthigh
FROM variants
LEFT JOIN (FROM computed NATURAL LEFT JOIN baseline) USING (variant)
GROUP BY variant
