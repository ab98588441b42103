-- Each monthly cohort's outcomes as they were known at the end of each month of its life.
-- uses: historical_features
SELECT
  cohort_month,
  age_months,
  last_day(cohort_month + to_months(age_months)) AS month_end,
  count(*) AS accounts,
  count(*) FILTER (went_bad AND decided_on < next_month) AS bad_accounts,
  count(*) FILTER (NOT went_bad AND decided_on < next_month) AS good_accounts,
  accounts - bad_accounts - good_accounts AS undecided_accounts,
  bad_accounts / accounts AS bad_share,
  (bad_accounts + good_accounts) / accounts AS decided_share
FROM (
  SELECT *, cohort_month + to_months(age_months + 1) AS next_month
  FROM (
    SELECT
      CAST(date_trunc('month', seventh_tran_date) AS DATE) AS cohort_month,
      CAST(unnest(generate_series(0, 12)) AS INTEGER) AS age_months,
      went_bad,
      decided_on
    FROM historical_features LEFT JOIN account_outcomes USING (account_id)
  )
)
WHERE next_month <= DATE '2024-07-01'
GROUP BY cohort_month, age_months
