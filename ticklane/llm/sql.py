"""Brute-force DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores
QUALIFY rank <= 5
"""

SIMILAR_DOCUMENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 2], ' ') FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY ALL
), links AS (
    SELECT common.doc_id, other
    FROM common JOIN sizes a ON a.doc_id = common.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 90 * (a.size + b.size - shared)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sizes.doc_id) AS n_links
FROM sizes
"""

BENCHMARK_OVERLAPS = r"""
WITH doc_tokens AS (
    SELECT doc_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS tokens FROM documents)
), item_tokens AS (
    SELECT item_id, least(len(tokens), 16) AS width, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (SELECT item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS tokens FROM benchmark)
    WHERE len(tokens) >= 8
), held AS (
    SELECT DISTINCT doc_id, item_id
    FROM doc_tokens d JOIN item_tokens i USING (token)
    QUALIFY count(*) OVER (PARTITION BY doc_id, item_id, d.place - i.place ORDER BY i.place RANGE 15 PRECEDING)
        >= width - width * 3 // 16
)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
    coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items
FROM documents LEFT JOIN held USING (doc_id)
GROUP BY doc_id
"""
