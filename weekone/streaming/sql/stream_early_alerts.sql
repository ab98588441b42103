-- Each account's features are computed afresh at each of its posting times, and the first
-- state with a high count is kept.
-- uses: qualifying_rows
WITH posted AS (SELECT * FROM qualifying_rows WHERE time_post IS NOT NULL),
moments AS (
  SELECT DISTINCT
    account_id,
    time_post AS alert_time,
    coalesce(
      min(CASE WHEN age_days BETWEEN 0 AND 90 THEN transaction_date END) OVER so_far,
      min(transaction_date) OVER so_far
    ) + 6 AS week_end
  FROM posted
  WINDOW so_far AS (PARTITION BY account_id ORDER BY time_post)
)
SELECT
  m.account_id,
  alert_time,
  CAST(sum(watch + cash) AS BIGINT) AS fwnumthigh,
  CAST(sum(debit + credit) AS DECIMAL(18, 2)) AS fwamtprch
FROM moments m
JOIN posted p
  ON p.account_id = m.account_id AND time_post <= alert_time AND transaction_date <= week_end
GROUP BY m.account_id, alert_time
HAVING sum(watch + cash) >= 5
QUALIFY alert_time = min(alert_time) OVER (PARTITION BY m.account_id)
