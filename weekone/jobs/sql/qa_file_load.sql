-- The well-formed lines of the QA extracts: those in which every filled cell has a value.
-- uses: csv_cells
SELECT * EXCLUDE (cells)
FROM (
  SELECT
    line_number AS line_id,
    TRY_CAST(whole_number(cells[2]) AS BIGINT) AS account_id,
    calendar_date(cells[3]) AS transaction_date,
    money(cells[4]) AS transaction_amount,
    calendar_date(cells[5]) AS date_open,
    money(cells[6]) AS original_credit_limit,
    TRY_CAST(whole_number(cells[7]) AS INTEGER) AS tran_code,
    TRY_CAST(whole_number(cells[8]) AS INTEGER) AS tran_cat_code,
    TRY_CAST(whole_number(cells[9]) AS INTEGER) AS tran_terms_bal,
    TRY_CAST(whole_number(cells[10]) AS INTEGER) AS merchant_category_code,
    cells[11] AS debit_credit_indicator,
    cells
  FROM csv_cells
  WHERE file_kind = 'qa' AND len(cells) = 11
)
WHERE list_count(cells[2:10])
  = list_count([account_id, tran_code, tran_cat_code, tran_terms_bal, merchant_category_code])
  + list_count([transaction_date, date_open])
  + list_count([transaction_amount, original_credit_limit])
