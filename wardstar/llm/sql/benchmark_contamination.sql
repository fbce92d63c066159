-- needs: lowered_documents
WITH
    texts AS (
        SELECT
            row_id, doc_id, regexp_extract_all(lowered, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM lowered_documents
    ),
    items AS (
        SELECT
            item_id::VARCHAR AS item_id,
            regexp_extract_all(
                translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
            ) AS words,
            least(len(words), 10) AS width
        FROM benchmark
    ),
    windows AS (
        SELECT item_id, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)])
            AS phrase
        FROM items
        WHERE len(words) > 0
    ),
    passages AS (
        SELECT
            row_id, width,
            unnest(range(1, len(words) - width + 2)) AS start,
            unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS phrase
        FROM texts JOIN (SELECT DISTINCT len(phrase) AS width FROM windows) ON width <= len(words)
    ),
    hits AS (
        SELECT
            row_id,
            count(DISTINCT place) AS n_hit,
            count(DISTINCT item_id) AS n_items,
            string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
        FROM (
            SELECT row_id, item_id, unnest(range(start, start + width)) AS place
            FROM passages JOIN windows USING (phrase)
        )
        GROUP BY row_id
    )
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(hits.n_items, 0) AS n_items,
    sha256(coalesce(item_ids, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (row_id)
