-- The amount $1 as a percentage of the limit $2, with ties to even. DuckDB divides decimals as
-- doubles, so the quotient is formed from whole cents.
CAST(CASE WHEN $2 > 0 THEN [
  sign(f.top) * 0.01 * (abs(f.top) // f.bottom + CASE
    WHEN 2 * (abs(f.top) % f.bottom) > f.bottom THEN 1
    WHEN 2 * (abs(f.top) % f.bottom) = f.bottom THEN abs(f.top) // f.bottom % 2
    ELSE 0 END)
  FOR f IN [{
    top: CAST(CAST($1 AS DECIMAL(38, 2)) * 1000000 AS HUGEINT),
    bottom: CAST(CAST($2 AS DECIMAL(38, 2)) * 100 AS HUGEINT)
  }]
][1] ELSE 0 END AS DECIMAL(18, 2))
