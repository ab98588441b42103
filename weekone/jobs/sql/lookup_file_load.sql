-- The well-formed lines of the lookup file, typed by its header.
-- uses: csv_cells
WITH named AS (
  SELECT
    line_number,
    cells,
    [lower(name) FOR name IN first(cells) OVER (ORDER BY line_number)] AS names,
    row_number() OVER (ORDER BY line_number) AS place
  FROM csv_cells
  WHERE file_kind = 'lookup'
),
picked AS (
  SELECT
    line_number,
    [cells[list_position(names, n)] FOR n IN ['tran_code', 'tran_cat_code', 'tran_terms_bal']]
      AS texts,
    cells[list_position(names, 'tran_group')] AS tran_group
  FROM named
  WHERE place > 1 AND len(cells) = len(names)
),
typed AS (SELECT *, [TRY_CAST(whole_number(cell) AS INTEGER) FOR cell IN texts] AS codes FROM picked)
SELECT
  line_number AS line_no,
  codes[1] AS tran_code,
  codes[2] AS tran_cat_code,
  codes[3] AS tran_terms_bal,
  tran_group
FROM typed
WHERE list_count(codes) = list_count(texts)
