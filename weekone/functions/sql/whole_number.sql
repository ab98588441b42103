-- The digits of a cell that holds a whole number; otherwise null.
CASE WHEN regexp_full_match($1, '-?[0-9]+(\.0)?') THEN split_part($1, '.', 1) END
