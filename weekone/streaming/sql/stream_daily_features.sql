-- The daily rows, over the postings that came in time, of the weeks that have closed.
-- uses: daily_runs_by_view
SELECT * EXCLUDE (ledger_view, run_date)
FROM daily_runs_by_view
WHERE ledger_view = 'in_time'
  AND seventh_tran_date + 3 < (SELECT CAST(max(time_post) AS DATE) FROM card_transactions)
