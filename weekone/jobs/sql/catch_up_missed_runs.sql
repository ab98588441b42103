-- The daily rows of the run dates without a logged success.
-- uses: daily_runs_by_view
SELECT * EXCLUDE (ledger_view)
FROM daily_runs_by_view
WHERE ledger_view = 'complete'
  AND run_date BETWEEN DATE '2023-10-06' AND DATE '2024-07-01'
  AND run_date NOT IN (SELECT run_date FROM daily_runs WHERE succeeded)
