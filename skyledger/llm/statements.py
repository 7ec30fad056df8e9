"""DuckDB SQL equivalents of the exact and near-duplicate corpus queries, run against a ``documents`` view."""

EXACT_COPIES_SQL = r"""
    WITH normalised AS (
        SELECT doc_id, length(coalesce(text, '')) AS length,
               regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS text
        FROM documents
    )
    SELECT doc_id,
           first_value(doc_id) OVER (PARTITION BY text ORDER BY length DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY text) AS group_size,
           doc_id = keep_id AS kept,
           sha256(text) AS text_sha256
    FROM normalised"""

SIMILAR_DOCUMENTS_SQL = r"""
    WITH RECURSIVE texts AS (
        SELECT doc_id,
               regexp_extract_all(
                   translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
               ) AS words
        FROM documents
    ), words AS (
        SELECT doc_id, len(words) AS length, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
    ), shingles AS (
        SELECT DISTINCT doc_id,
               concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS shingle
        FROM words
        WINDOW w AS (PARTITION BY doc_id ORDER BY place)
        QUALIFY place <= greatest(length - 3, 1)
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), shared AS (
        SELECT one.doc_id AS a, other.doc_id AS b, count(*) AS overlap
        FROM shingles one JOIN shingles other ON one.shingle = other.shingle AND one.doc_id <> other.doc_id
        GROUP BY ALL
    ), links AS (
        SELECT a, b
        FROM shared JOIN sizes one ON one.doc_id = a JOIN sizes other ON other.doc_id = b
        WHERE 100 * overlap >= 85 * (one.n_shingles + other.n_shingles - overlap)
    ), reachable AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION
        SELECT doc_id, b FROM reachable JOIN links ON reached = a
    )
    SELECT doc_id, n_shingles, min(reached) AS component_id,
           (SELECT count(*) FROM links WHERE a = doc_id) AS n_links, doc_id = min(reached) AS kept
    FROM sizes JOIN reachable USING (doc_id)
    GROUP BY doc_id, n_shingles"""
