-- The correlation of mean ranks for each pair of features.
-- uses: feature_values
WITH ranked AS (
  SELECT
    *,
    rank() OVER (PARTITION BY feature ORDER BY value)
      + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
  FROM feature_values
),
listed AS (
  SELECT
    unnest([1, 2, 3, 4, 5, 6]) AS place,
    unnest(['days_to_ftran', 'fwamtprch', 'fwpctprchcl', 'fwmccnumth', 'fwnumcash', 'fwnumthigh'])
      AS feature
)
SELECT
  earlier.feature AS feature_a,
  later.feature AS feature_b,
  count(a.account_id) AS accounts,
  CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
    THEN corr(a.mean_rank, b.mean_rank) END AS correlation
FROM listed earlier
JOIN listed later ON earlier.place < later.place
LEFT JOIN ranked a ON a.feature = earlier.feature
LEFT JOIN ranked b ON b.feature = later.feature AND b.account_id = a.account_id
GROUP BY earlier.feature, later.feature
