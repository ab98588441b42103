-- The rows of a year of daily runs, each seeing only what was posted before its date.
-- uses: daily_runs_by_view
SELECT * EXCLUDE (ledger_view, run_date)
FROM daily_runs_by_view
WHERE ledger_view = 'as_posted' AND run_date BETWEEN DATE '2023-07-02' AND DATE '2024-07-01'
