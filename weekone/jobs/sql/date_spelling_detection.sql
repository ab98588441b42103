-- For each QA file and date column, the spelling that most of its cells fit.
-- uses: csv_cells
WITH
spellings (place, spelling, form) AS (
  VALUES
    (1, 'yyyy-MM-dd', '(\d{4})-\d\d-\d\d'),
    (2, 'yyyy-MM-dd HH:mm:ss', '(\d{4})-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d'),
    (3, 'M/d/yyyy', '\d\d?/\d\d?/(\d{4})'),
    (4, 'd/M/yyyy', '\d\d?/\d\d?/(\d{4})'),
    (5, 'yyyy/M/d', '(\d{4})/\d\d?/\d\d?'),
    (6, 'yyyyMMdd', '(\d{4})\d{4}'),
    (7, 'd MMM yyyy', '\d\d? [A-Za-z]{3} (\d{4})')
),
date_cells AS (
  SELECT
    file_name,
    unnest(['transaction_date', 'date_open']) AS column_name,
    unnest([cells[3], cells[5]]) AS cell
  FROM csv_cells JOIN qa_lines ON line_id = line_number
  WHERE file_kind = 'qa' AND len(cells) = 11 AND qa_lines.line_text <> concat(
    'a,account_id,transaction_date,transaction_amount,date_open,original_credit_limit,',
    'tran_code,tran_cat_code,tran_terms_bal,merchant_category_code,debit_credit_indicator'
  )
),
readings AS (
  SELECT
    *,
    CAST(CASE
      WHEN NOT regexp_full_match(cell, form) OR regexp_extract(cell, form, 1) = '0000' THEN NULL
      WHEN place <= 2 THEN try_strptime(cell[:10], '%Y-%m-%d')
      WHEN place = 3 THEN try_strptime(cell, '%m/%d/%Y')
      WHEN place = 4 THEN try_strptime(cell, '%d/%m/%Y')
      WHEN place = 5 THEN try_strptime(cell, '%Y/%m/%d')
      WHEN place = 6 THEN try_strptime(cell, '%Y%m%d')
      ELSE try_strptime(cell, '%d %b %Y')
    END AS DATE) AS day
  FROM date_cells, spellings
),
tallies AS (
  SELECT
    file_name, column_name, place, spelling,
    count(cell) AS filled_cells, count(day) AS fitting_cells,
    min(day) AS first_date, max(day) AS last_date
  FROM readings
  GROUP BY ALL
)
SELECT
  file_name,
  column_name,
  CASE WHEN fitting_cells > 0 THEN spelling END AS spelling,
  fitting_cells > 0 AND count(*) OVER (PARTITION BY file_name, column_name, fitting_cells) > 1
    AS ambiguous,
  filled_cells, fitting_cells, first_date, last_date
FROM tallies
QUALIFY row_number() OVER (
  PARTITION BY file_name, column_name ORDER BY fitting_cells DESC, place
) = 1
