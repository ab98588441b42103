-- Weight of evidence per decile bin of each feature, and its information value.
-- uses: feature_values
WITH labelled AS (SELECT * FROM feature_values WHERE went_bad IS NOT NULL),
cuts AS (
  SELECT feature, list_distinct([sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)]) AS points
  FROM (SELECT feature, list_sort(list(value)) AS sorted FROM labelled GROUP BY feature)
),
bins AS (
  SELECT
    feature,
    CAST(len([point FOR point IN points IF point < value]) AS INTEGER) AS bin_number,
    min(value) AS low_value,
    max(value) AS high_value,
    count(*) FILTER (NOT went_bad) AS good_accounts,
    count(*) FILTER (went_bad) AS bad_accounts
  FROM labelled JOIN cuts USING (feature)
  GROUP BY feature, bin_number
),
shares AS (
  SELECT
    *,
    (good_accounts + 0.5) / (sum(good_accounts) OVER own + 0.5 * count(*) OVER own) AS good,
    (bad_accounts + 0.5) / (sum(bad_accounts) OVER own + 0.5 * count(*) OVER own) AS bad
  FROM bins
  WINDOW own AS (PARTITION BY feature)
)
SELECT
  * EXCLUDE (good, bad),
  ln(good / bad) AS evidence_weight,
  sum((good - bad) * ln(good / bad)) OVER (PARTITION BY feature) AS information_value
FROM shares
