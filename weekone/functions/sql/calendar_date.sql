-- The value of a cell that holds a date in one of the three spellings; otherwise null.
CAST(CASE
  WHEN regexp_matches($1, '^0000|0000$') THEN NULL
  WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d') THEN try_strptime($1, '%Y-%m-%d')
  WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
    THEN try_strptime($1, '%Y-%m-%d %H:%M:%S')
  WHEN regexp_full_match($1, '\d\d?/\d\d?/\d{4}') THEN try_strptime($1, '%m/%d/%Y')
END AS DATE)
