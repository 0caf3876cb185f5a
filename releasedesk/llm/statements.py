"""DuckDB SQL reference implementations of three queries, used in tests. Written for clarity rather than speed."""

EXACT_DUPLICATE_GROUPS_SQL = r"""
    SELECT doc_id,
           first_value(doc_id) OVER (PARTITION BY body ORDER BY length(coalesce(text, '')) DESC, doc_id) AS keep_id,
           count(*) OVER (PARTITION BY body) AS group_size,
           doc_id = keep_id AS kept,
           sha256(body) AS text_sha256
    FROM (SELECT *, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS body FROM documents)
"""

NEAR_DUPLICATE_GROUPS_SQL = r"""
    WITH RECURSIVE worded AS (
        SELECT doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
        ) AS words
        FROM documents
    ), shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(
            generate_series(1, greatest(len(words) - 2, 1)), lambda i: concat_ws(' ', words[i], words[i+1], words[i+2])
        )) AS shingle
        FROM worded WHERE len(words) > 0
    ), sizes AS (
        SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), links AS (
        SELECT one, other
        FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
              FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
        JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
        WHERE 100 * common >= 85 * (a.n_shingles + b.n_shingles - common)
    ), reachable AS (
        SELECT doc_id, doc_id AS reached FROM documents
        UNION
        SELECT doc_id, other FROM reachable JOIN links ON one = reached
    )
    SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
    FROM reachable JOIN sizes USING (doc_id)
    GROUP BY doc_id, n_shingles
"""

ARCHIVED_PAGES_SQL = """
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
           if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
           if(record_type = 'revisit', last_id, NULL) AS refers_to
    FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS last_id FROM pages)
"""
