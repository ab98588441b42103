-- The historical features from the rows posted before each of two dates.
-- uses: qualifying_rows
SELECT
  as_of,
  account_id,
  first_date + 6 AS seventh_tran_date,
  coalesce(first_early - early_open, 0) AS days_to_ftran,
  CAST(sum(debit + credit) AS DECIMAL(18, 2)) AS fwamtprch,
  percent_of_limit(fwamtprch, max(original_credit_limit)) AS fwpctprchcl,
  CAST(sum(watch) AS BIGINT) AS fwmccnumth,
  CAST(sum(cash) AS BIGINT) AS fwnumcash,
  CAST(sum(watch + cash) AS BIGINT) AS fwnumthigh
FROM (
  SELECT
    *,
    min(transaction_date) OVER account AS first_date,
    min(CASE WHEN age_days BETWEEN 0 AND 90 THEN date_open END) OVER account AS early_open,
    min(CASE WHEN age_days BETWEEN 0 AND 90 THEN transaction_date END) OVER account AS first_early
  FROM (SELECT *, unnest([DATE '2024-03-02', DATE '2024-03-06']) AS as_of FROM qualifying_rows)
  WHERE time_post IS NULL OR time_post < as_of
  WINDOW account AS (PARTITION BY as_of, account_id)
)
WHERE transaction_date <= coalesce(first_early, first_date) + 6
GROUP BY as_of, account_id, first_date, first_early, early_open
