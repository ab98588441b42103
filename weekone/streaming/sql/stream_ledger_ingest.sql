-- The enriched ledger without copies.
-- uses: enriched_ledger
SELECT DISTINCT * EXCLUDE (age_days, qualifying) FROM enriched_ledger
