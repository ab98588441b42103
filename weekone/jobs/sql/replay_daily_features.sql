-- The rows of a year of daily runs, over the complete ledger.
-- uses: daily_runs_by_view
SELECT * EXCLUDE (ledger_view, run_date)
FROM daily_runs_by_view
WHERE ledger_view = 'complete' AND run_date BETWEEN DATE '2023-07-02' AND DATE '2024-07-01'
