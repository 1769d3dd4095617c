"""DuckDB SQL reference implementations of selected corpus queries. Input ids must be unique."""

from string import ascii_lowercase, ascii_uppercase

_LOWER = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORDS = rf"regexp_extract_all({_LOWER}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_CONTAMINATION = f"""
WITH items AS (SELECT item_id, {_WORDS} AS words FROM benchmark),
phrases AS (
    SELECT item_id, least(len(words), 10) AS size,
           unnest([array_to_string(words[n:n + 9], ' ')
                   FOR n IN range(1, greatest(len(words) - 8, 2))]) AS phrase
    FROM items WHERE len(words) > 0
),
texts AS (SELECT doc_id, {_WORDS} AS words FROM documents),
tokens AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS start FROM texts),
following AS (
    SELECT doc_id, start, list(word) OVER ten AS words FROM tokens
    WINDOW ten AS (PARTITION BY doc_id ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
),
runs AS (
    SELECT doc_id, start, size, array_to_string(words[1:size], ' ') AS phrase
    FROM following JOIN (SELECT DISTINCT size FROM phrases) ON size <= len(words)
),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + size)) AS place
    FROM runs JOIN phrases USING (size, phrase)
),
totals AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
           sha256(coalesce(html, '')) AS payload_digest
    FROM pages
),
resolved AS (
    SELECT *, CASE WHEN payload_bytes >= 100
                   THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
              END AS refers_to
    FROM payloads
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM resolved
"""

LINE_DEDUP = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS text, unnest(range(len(parts))) AS place FROM split),
keyed AS (
    SELECT *, regexp_replace({_LOWER}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
),
judged AS (
    SELECT *, key IN (
        SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
    ) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(text, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
           AS kept_sha256
FROM judged GROUP BY doc_id
"""

# Template for any table or subquery whose vectors all have the same dimension.
TRAINING_TRIPLES = """
WITH points AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector FROM {embeddings}
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT a.vec_id AS anchor_id, b.vec_id, a.label = b.label AS same,
           list_dot_product(a.vector, b.vector)::BIGINT AS score
    FROM points a JOIN points b ON a.vec_id % 50 = 0 AND a.vec_id <> b.vec_id
),
positives AS (
    SELECT * FROM scores WHERE same
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id)::INTEGER
           AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n USING (anchor_id)
WHERE NOT n.same AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""

HARD_NEGATIVES = TRAINING_TRIPLES.format(embeddings="embeddings")

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words
    FROM (SELECT coalesce(lang, 'und') AS lang,
                 unnest(regexp_split_to_array({_LOWER}, '[.,;:!?\x0A-\x0D]')) AS piece
          FROM documents)
),
counts AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([words[n:n + size - 1] FOR n IN range(1, len(words) - size + 2)])
              AS words
          FROM (SELECT *, unnest([1, 2, 3]) AS size FROM pieces))
    GROUP BY ALL
),
candidates AS (SELECT lang, words, f AS a FROM counts WHERE len(words) > 1 AND f >= 10),
held AS (
    SELECT lang, unnest([words[1:2], words[2:3]]) AS part, a FROM candidates WHERE len(words) = 3
),
cuts AS (
    SELECT *, unnest(range(1, len(words))) AS k FROM candidates c
    WHERE NOT EXISTS (
        FROM held h WHERE h.lang = c.lang AND h.part = c.words AND 100 * h.a >= 50 * c.a)
),
scored AS (
    SELECT c.lang, array_to_string(c.words, ' ') AS phrase, a, x.f AS l, y.f AS r,
           (1000000::HUGEINT * a * a // (x.f::HUGEINT * y.f))::BIGINT AS score
    FROM cuts c
    JOIN counts x ON x.lang = c.lang AND x.words = c.words[:k]
    JOIN counts y ON y.lang = c.lang AND y.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
