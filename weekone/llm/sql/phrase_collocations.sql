WITH
pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (
        SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
        FROM documents
    )
),
sizes AS (SELECT lang, CAST(sum(len(words)) AS BIGINT) AS n FROM pieces GROUP BY lang),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (
        SELECT lang, unnest(flatten([
            [words[first:first + width - 1] FOR first IN generate_series(1, len(words) - width + 1)]
            FOR width IN [1, 2, 3, 4]
        ])) AS words
        FROM pieces
    )
    GROUP BY lang, words
    HAVING f >= 30
),
cuts AS (
    SELECT
        whole.lang, whole.words, whole.f AS a, head.f AS l, tail.f AS r,
        CAST(2000000 * CAST(a AS HUGEINT) // (l + r) AS BIGINT) AS score
    FROM (SELECT *, unnest(generate_series(1, len(words) - 1)) AS k FROM counts) AS whole
    JOIN counts AS head ON head.lang = whole.lang AND head.words = whole.words[:k]
    JOIN counts AS tail ON tail.lang = whole.lang AND tail.words = whole.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
),
held AS (
    SELECT lang, f, unnest(flatten([
        [words[first:first + width - 1] FOR first IN generate_series(1, len(words) - width + 1)]
        FOR width IN generate_series(2, len(words) - 1)
    ])) AS part
    FROM counts
),
kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM cuts
    ANTI JOIN held ON held.lang = cuts.lang AND held.part = cuts.words AND 100 * held.f >= 80 * a
)
SELECT
    lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM kept JOIN sizes USING (lang)
QUALIFY rank <= 2000
