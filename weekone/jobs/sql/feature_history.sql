-- The historical features on every run date that brought an account a row, where they changed.
-- uses: qualifying_rows
WITH seen AS (
  SELECT
    account_id, transaction_date, date_open, age_days, original_credit_limit,
    debit, credit, cash, watch,
    greatest(CAST(time_post AS DATE) + 1, DATE '2023-07-02') AS seen_from
  FROM qualifying_rows
  WHERE seen_from <= DATE '2024-07-01'
),
snapshots AS (
  SELECT
    *,
    min(transaction_date) OVER run AS first_date,
    min(CASE WHEN age_days BETWEEN 0 AND 90 THEN date_open END) OVER run AS early_open,
    min(CASE WHEN age_days BETWEEN 0 AND 90 THEN transaction_date END) OVER run AS first_early
  FROM seen JOIN (SELECT DISTINCT account_id, seen_from AS valid_from FROM seen) USING (account_id)
  WHERE seen_from <= valid_from
  WINDOW run AS (PARTITION BY account_id, valid_from)
),
states AS (
  SELECT
    account_id,
    valid_from,
    first_date + 6 AS seventh_tran_date,
    coalesce(first_early - early_open, 0) AS days_to_ftran,
    CAST(sum(debit + credit) AS DECIMAL(18, 2)) AS fwamtprch,
    percent_of_limit(fwamtprch, max(original_credit_limit)) AS fwpctprchcl,
    CAST(sum(watch) AS BIGINT) AS fwmccnumth,
    CAST(sum(cash) AS BIGINT) AS fwnumcash,
    CAST(sum(watch + cash) AS BIGINT) AS fwnumthigh
  FROM snapshots
  WHERE transaction_date <= coalesce(first_early, first_date) + 6
  GROUP BY account_id, valid_from, first_date, first_early, early_open
),
changes AS (
  SELECT *, (seventh_tran_date, days_to_ftran, fwamtprch, fwmccnumth, fwnumcash) AS state
  FROM states
  QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY account_id ORDER BY valid_from)
)
SELECT
  account_id,
  CAST(row_number() OVER account AS INTEGER) AS version_number,
  valid_from,
  lead(valid_from) OVER account AS valid_to,
  * EXCLUDE (account_id, valid_from, state)
FROM changes
WINDOW account AS (PARTITION BY account_id ORDER BY valid_from)
