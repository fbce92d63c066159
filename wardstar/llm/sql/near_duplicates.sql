-- needs: lowered_documents
WITH RECURSIVE
    sets AS (
        SELECT
            row_id, doc_id,
            list_distinct([
                array_to_string(words[i:i + 4], ' ')
                FOR i IN range(1, greatest(len(words) - 4, sign(len(words))) + 1)
            ]) AS shingles
        FROM (
            SELECT *, regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
            FROM lowered_documents
        )
    ),
    postings AS (SELECT row_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT a.row_id AS one, b.row_id AS other
        FROM postings AS a JOIN postings AS b ON a.shingle = b.shingle AND a.row_id != b.row_id
        GROUP BY a.row_id, b.row_id, a.size, b.size
        HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
    ),
    reachable(row_id, doc_id) AS (
        SELECT row_id, doc_id FROM sets
        UNION
        SELECT other, doc_id FROM reachable JOIN links ON row_id = one
    )
SELECT
    doc_id,
    len(shingles) AS n_shingles,
    (SELECT min(doc_id) FROM reachable WHERE row_id = sets.row_id) AS component_id,
    (SELECT count(*) FROM links WHERE one = sets.row_id) AS n_links
FROM sets
