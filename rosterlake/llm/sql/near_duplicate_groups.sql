-- Every pair of rows that shares a shingle is compared, and links are followed to their end.
WITH RECURSIVE worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT row_id, string_agg(word, ' ') OVER following_four AS shingle
    FROM (
        SELECT row_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM worded
    )
    WINDOW following_four AS (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING
    )
    QUALIFY place <= greatest(n - 3, 1)
),
sized AS (SELECT *, count(*) OVER (PARTITION BY row_id) AS size FROM shingles),
links AS (
    SELECT a.row_id, b.row_id AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.row_id <> b.row_id
    GROUP BY a.row_id, b.row_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached AS (
    SELECT row_id, doc_id AS reached_id FROM worded
    UNION
    SELECT other, reached_id FROM reached JOIN links USING (row_id)
)
SELECT
    doc_id,
    (SELECT count(*) FROM shingles WHERE row_id = worded.row_id) AS n_shingles,
    (SELECT min(reached_id) FROM reached WHERE row_id = worded.row_id) AS component_id,
    (SELECT count(*) FROM links WHERE row_id = worded.row_id) AS n_links
FROM worded
