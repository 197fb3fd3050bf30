"""Brute-force reference implementations of the exact corpus queries, in DuckDB SQL."""

EXACT_DUPLICATES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content
    FROM documents
)
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id = min(doc_id) OVER copies AS kept,
       sha256(content) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY content)
"""

JACCARD_COMPONENTS_SQL = r"""
WITH RECURSIVE split AS (
    SELECT doc_id,
           regexp_extract_all(
               translate(
                   coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
               ),
               '[^\x20\x09-\x0D]+'
           ) AS words
    FROM documents
),
sets AS MATERIALIZED (
    SELECT doc_id,
           list_sort(list_distinct([
               array_to_string(words[first:first + 4], ' ')
               FOR first IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
           ])) AS shingles
    FROM split
),
postings AS MATERIALIZED (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM postings a JOIN postings b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS origin FROM sets
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (doc_id)
)
SELECT doc_id,
       len(shingles) AS n_shingles,
       (SELECT min(origin) FROM reached WHERE reached.doc_id = sets.doc_id) AS component_id,
       if(len(shingles) = 0, doc_id, min(doc_id) OVER (PARTITION BY shingles)) AS class_id
FROM sets
"""

COSINE_COMPONENTS_SQL = """
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
      AND len([x FOR x IN embedding IF x <> 0]) > 0
),
links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other_id
    FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
),
reached AS (
    SELECT vec_id, vec_id AS origin FROM embeddings
    UNION
    SELECT other_id, origin FROM reached JOIN links USING (vec_id)
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(origin) AS component_id,
       vec_id = min(origin) AS kept
FROM reached
GROUP BY vec_id
"""
