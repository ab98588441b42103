-- Each account day with the totals of the seven calendar days that end on it.
-- uses: account_day_totals
SELECT
  d.account_id,
  d.transaction_date,
  CAST(sum(w.purchase_debits - w.purchase_credits) AS DECIMAL(18, 2)) AS net_purchases,
  percent_of_limit(net_purchases, max_limit) AS percent_of_limit,
  CAST(sum(w.cash_debits - w.cash_credits) AS BIGINT) AS net_cash_count,
  CAST(sum(w.watch_debits) AS BIGINT) AS watch_count,
  net_cash_count + watch_count AS high_count
FROM account_day_totals d
JOIN account_day_totals w
  ON w.account_id = d.account_id AND d.transaction_date - w.transaction_date BETWEEN 0 AND 6
LEFT JOIN (
  SELECT account_id, max(original_credit_limit) AS max_limit FROM card_accounts GROUP BY account_id
) a ON a.account_id = d.account_id
GROUP BY d.account_id, d.transaction_date, max_limit
