WITH
split AS (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM split
    )
),
widespread AS (
    SELECT content, true AS removed
    FROM lines
    WHERE content <> ''
    GROUP BY content
    HAVING count(DISTINCT source) >= 10
),
cleaned AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (removed IS NULL), '') AS text,
        count(removed) AS removed_lines
    FROM lines LEFT JOIN widespread USING (content)
    GROUP BY doc_id
)
SELECT doc_id, source, cleaned.text, coalesce(removed_lines, 0) AS removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
