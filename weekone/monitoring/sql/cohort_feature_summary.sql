-- Each feature's statistics per cohort, and for all accounts under a null cohort.
-- uses: feature_values
SELECT
  month AS cohort_month,
  feature,
  count(*) AS accounts,
  count(*) FILTER (value = 0) AS zero_accounts,
  count(*) FILTER (value < 0) AS negative_accounts,
  min(value) AS min_value,
  list_sort(list(value))[(count(*) + 1) // 2] AS median_value,
  max(value) AS max_value,
  avg(value) AS mean_value,
  stddev_samp(value) AS stddev_value
FROM feature_values
GROUP BY GROUPING SETS ((month, feature), (feature))
