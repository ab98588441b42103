-- Each feature's area under the ROC curve, from rank sums, and its largest gap in shares.
-- uses: feature_values
WITH ranked AS (
  SELECT
    *,
    (rank() OVER upto + count(*) OVER upto) / 2 AS mean_rank,
    count(*) FILTER (went_bad) OVER upto / nullif(count(*) FILTER (went_bad) OVER own, 0)
      - count(*) FILTER (NOT went_bad) OVER upto
      / nullif(count(*) FILTER (NOT went_bad) OVER own, 0) AS gap
  FROM (SELECT *, unnest([month, NULL]) AS cohort_month FROM feature_values)
  WHERE went_bad IS NOT NULL
  WINDOW
    own AS (PARTITION BY feature, cohort_month),
    upto AS (PARTITION BY feature, cohort_month ORDER BY value)
)
SELECT
  feature,
  cohort_month,
  count(*) FILTER (NOT went_bad) AS good_accounts,
  count(*) FILTER (went_bad) AS bad_accounts,
  (sum(mean_rank) FILTER (went_bad) - bad_accounts * (bad_accounts + 1) / 2)
    / nullif(good_accounts * bad_accounts, 0) AS auc,
  max(abs(gap)) AS ks
FROM ranked
GROUP BY feature, cohort_month
