"""Brute-force DuckDB reference SQL for the corpus queries, excluding those that need a tokenizer or a model."""

_COMPONENTS_CTE = """
reach(id, other) AS (
    SELECT a, b FROM links
    UNION
    SELECT reach.id, links.b FROM reach JOIN links ON links.a = reach.other
),
components AS (SELECT id, min(other) AS component_id FROM reach GROUP BY id)"""

NEAR_DUPLICATE_DOCUMENTS = rf"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i:i + 4], ' ') FOR i IN generate_series(1, greatest(len(words) - 4, 1))]) AS run
    FROM split WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM shingles x JOIN shingles y USING (run) GROUP BY ALL
),
links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * shared.n >= 75 * (x.n + y.n - shared.n)
),{_COMPONENTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(component_id, doc_id) AS component_id,
    doc_id = coalesce(component_id, doc_id) AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON id = doc_id
"""

NEAR_DUPLICATE_VECTORS = f"""
WITH RECURSIVE usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b FROM usable x, usable y
    WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.95 END
),
degrees AS (SELECT a AS vec_id, count(*) - 1 AS n FROM links GROUP BY a),{_COMPONENTS_CTE}
SELECT vec_id, coalesce(n, 0) AS n_links, coalesce(component_id, vec_id) AS component_id,
    vec_id = coalesce(component_id, vec_id) AS kept
FROM embeddings LEFT JOIN degrees USING (vec_id) LEFT JOIN components ON id = vec_id
"""

_ALPHANUMERIC_WORDS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
)"""

BENCHMARK_OVERLAP = f"""
WITH docs AS (SELECT doc_id, {_ALPHANUMERIC_WORDS} AS words FROM documents),
items AS (SELECT item_id, {_ALPHANUMERIC_WORDS} AS words FROM benchmark),
passages AS (
    SELECT item_id, unnest([words[i:i + 9] FOR i IN generate_series(1, greatest(len(words) - 9, 1))]) AS passage
    FROM items WHERE len(words) > 0
),
runs AS (
    SELECT doc_id, unnest(generate_series(1, len(words))) AS place,
        unnest([words[i:i + n - 1] FOR i IN generate_series(1, len(words))]) AS passage
    FROM docs, (SELECT DISTINCT len(passage) AS n FROM passages)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(place, place + len(passage))) AS word FROM runs JOIN passages USING (passage)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id::VARCHAR, ',' ORDER BY item_id::VARCHAR) AS listed
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""

REPEATED_LINES = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS all_lines FROM documents),
lines AS (SELECT doc_id, unnest(all_lines) AS line, generate_subscripts(all_lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(
        regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
    ) AS line_key
    FROM lines
),
judged AS (SELECT *, length(line_key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY line_key) AS dropped FROM keyed)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""

HARD_NEGATIVES = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, label, [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding IF isfinite(x)] AS v FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scored AS MATERIALIZED (
    SELECT a.vec_id AS anchor_id, r.vec_id AS id, a.label = r.label AS same_label,
        coalesce(list_sum(list_transform(a.v, lambda x, i: x * r.v[i])), 0) AS score
    FROM usable a JOIN usable r ON len(a.v) = len(r.v) AND a.vec_id != r.vec_id WHERE a.vec_id % 100 = 0
),
positives AS (
    FROM scored WHERE same_label QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, id) <= 5
)
SELECT anchor_id, p.id AS positive_id,
    row_number() OVER (PARTITION BY anchor_id, p.id ORDER BY n.score DESC, n.id)::INT AS rank,
    n.id AS negative_id, p.score::BIGINT AS positive_score, n.score::BIGINT AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.same_label AND 100 * n.score BETWEEN 80 * p.score AND 100 * p.score QUALIFY rank <= 5
"""
