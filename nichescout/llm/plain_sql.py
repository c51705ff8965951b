"""Brute-force DuckDB SQL reference implementations of selected corpus queries."""

TEXT_DUPLICATES = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, CASE WHEN len(words) < 2 THEN words
        ELSE list_distinct([words[n] || ' ' || words[n + 1] FOR n IN range(1, len(words))])
        END AS shingles
    FROM split
), shingles AS (
    SELECT DISTINCT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets
JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
        AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b
    ON a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.95
), reached AS (
    SELECT vec_id, vec_id AS other FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON reached.other = links.vec_id
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, vec_id = component_id AS kept
FROM embeddings
JOIN (SELECT vec_id, min(other) AS component_id FROM reached GROUP BY vec_id) USING (vec_id)
LEFT JOIN (SELECT vec_id, count(*) AS n_links FROM links GROUP BY vec_id) USING (vec_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
        min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string([
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
            1 + ((('0x' || substr(hex, 1 + n // 8 * 10, 10))::BIGINT >> (35 - n % 8 * 5)) & 31)]
        FOR n IN range(32)], '') AS payload_digest,
    CASE WHEN page_id = first_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM payloads
"""

NEAREST_VECTORS = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
        list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM usable query JOIN usable other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
    vec_id, score
FROM scored QUALIFY rank <= 5
"""
