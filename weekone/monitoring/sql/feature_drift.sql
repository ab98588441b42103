-- The population stability index of each later cohort, over the baseline's decile bins.
-- uses: feature_values
WITH dated AS (
  SELECT feature, value, CASE WHEN seventh_tran_date >= DATE '2024-01-01' THEN month END AS cohort
  FROM feature_values
),
baseline AS (SELECT * FROM dated WHERE cohort IS NULL),
cuts AS (
  SELECT feature, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS points
  FROM (SELECT feature, list_sort(list(value)) AS sorted FROM baseline GROUP BY feature)
),
populations AS (
  SELECT
    feature,
    cohort,
    len(points) + 1 AS bins,
    list(len([point FOR point IN points IF point < value])) AS members
  FROM dated JOIN cuts USING (feature)
  GROUP BY feature, cohort, points
),
shares AS (
  SELECT
    feature, cohort, bins, bin, len(members) AS accounts,
    (len([m FOR m IN members IF m = bin]) + 0.5) / (len(members) + 0.5 * bins) AS share
  FROM (SELECT *, unnest(range(bins)) AS bin FROM populations)
)
SELECT
  c.feature,
  c.cohort AS cohort_month,
  c.accounts,
  CAST(c.bins AS INTEGER) AS bins,
  sum((c.share - b.share) * ln(c.share / b.share)) AS psi
FROM shares c
JOIN shares b ON b.feature = c.feature AND b.bin = c.bin
WHERE c.cohort IS NOT NULL AND b.cohort IS NULL
GROUP BY c.feature, c.cohort, c.accounts, c.bins
