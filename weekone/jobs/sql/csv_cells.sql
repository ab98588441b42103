-- The unquoted cells of every line of the QA and lookup files whose quoting is sound.
SELECT
  file_kind,
  line_number,
  [
    nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
    FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
  ] AS cells,
  line_text
FROM (
  SELECT 'qa' AS file_kind, line_id AS line_number, line_text FROM qa_lines
  UNION ALL
  SELECT 'lookup', line_no, line_text FROM lookup_lines
)
WHERE line_text <> '' AND regexp_full_match(line_text || ',', '(("(?:[^"]|"")*"|[^",]*),)*')
