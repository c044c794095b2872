-- Every window of every item is looked up among all runs of words of the documents.
WITH worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT false AS is_item, doc_id AS id, text FROM documents
        UNION ALL
        SELECT true, item_id, text FROM benchmark
    )
),
runs AS (
    SELECT *, list(word) OVER (
        PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING
    ) AS run
    FROM (
        SELECT row_id, is_item, id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM worded
    )
),
windows AS (
    SELECT id::VARCHAR AS item, run, len(run) AS size
    FROM runs
    WHERE is_item AND (place = 1 OR len(run) = 10)
),
hits AS (
    SELECT row_id, item, unnest(range(place, place + size)) AS hit
    FROM (
        SELECT row_id, place, run[:size] AS run
        FROM runs, (SELECT DISTINCT size FROM windows)
        WHERE NOT is_item
    )
    JOIN windows USING (run)
)
SELECT
    id AS doc_id,
    n_words,
    count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT row_id, id, len(words) AS n_words FROM worded WHERE NOT is_item)
LEFT JOIN hits USING (row_id)
GROUP BY row_id, id, n_words
