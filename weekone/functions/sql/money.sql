-- The value of a cell that holds an amount; otherwise null.
CASE WHEN regexp_full_match($1, '-?[0-9]+(\.[0-9]{1,2})?') THEN TRY_CAST($1 AS DECIMAL(18, 2)) END
