"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY coalesce(html, '')) AS latest
    FROM pages
), typed AS (
    SELECT *, strlen(payload) >= 1000 AND page_id < latest AS revisits FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN revisits THEN latest END AS refers_to
FROM typed
"""

_FINITE_VECTORS = """
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
"""

EMBEDDING_GROUPS = f"""
WITH RECURSIVE vectors AS (
    SELECT * FROM ({_FINITE_VECTORS}) WHERE len(list_filter(vector, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other
    FROM vectors a JOIN vectors b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.98
), reached (vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""

DOCUMENT_GROUPS = r"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), placed AS (
    SELECT doc_id, len(words) AS total, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word, 1) OVER later, lead(word, 2) OVER later,
        lead(word, 3) OVER later, lead(word, 4) OVER later
    ) AS shingle
    FROM placed
    WINDOW later AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(1, total - 4)
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS size
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT shared.doc_id, other
    FROM shared JOIN sizes a ON a.doc_id = shared.doc_id JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.size >= 80 * (a.size + b.size - shared.size)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT sizes.doc_id, size AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id)
GROUP BY sizes.doc_id, size
"""

NEAREST_EMBEDDINGS = f"""
WITH vectors AS (
    SELECT vec_id, list_transform(vector, lambda x: floor(64 * x)) AS vector FROM ({_FINITE_VECTORS})
), scored AS (
    SELECT a.vec_id AS query_id, b.vec_id, CAST(list_inner_product(a.vector, b.vector) AS BIGINT) AS score
    FROM vectors a JOIN vectors b ON a.vec_id != b.vec_id
    WHERE a.vec_id % 20 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 20
"""

_LOWER_CASED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_LOWER_CASED}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), starts AS (
    SELECT lang, words, generate_subscripts(words, 1) AS place
    FROM (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces)
), counts AS MATERIALIZED (
    SELECT lang, array_to_string(words[place : place + size - 1], ' ') AS phrase, size, count(*) AS f
    FROM starts, range(1, 6) sizes(size)
    WHERE place + size - 1 <= len(words)
    GROUP BY ALL
), candidates AS MATERIALIZED (
    FROM counts WHERE size > 1 AND f >= 100
), cuts AS (
    SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words, unnest(range(1, size)) AS cut
    FROM candidates own
    WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = own.lang AND longer.size > own.size AND longer.f >= own.f
          AND contains(' ' || longer.phrase || ' ', ' ' || own.phrase || ' ')
    )
), scored AS (
    SELECT cuts.lang, cuts.phrase, a, head.f AS l, tail.f AS r, n,
           CAST(1000::HUGEINT * a * n // (head.f::HUGEINT * tail.f) AS BIGINT) AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:cut], ' ')
    JOIN counts tail ON tail.lang = cuts.lang AND tail.phrase = array_to_string(words[cut + 1:], ' ')
    JOIN (SELECT lang, sum(f)::BIGINT AS n FROM counts WHERE size = 1 GROUP BY lang) sizes ON sizes.lang = cuts.lang
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, cut) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000
"""

_NORMALISED_WORDS = (
    rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_LEAKS = f"""
WITH items AS (
    SELECT item_id::VARCHAR AS item_id, {_NORMALISED_WORDS} AS words, least(10, len(words)) AS size FROM benchmark
), windows AS (
    SELECT item_id, size, unnest(list_transform(range(len(words) - size + 1), lambda n: words[n + 1 : n + size])) AS run
    FROM items
    WHERE size > 0
), docs AS MATERIALIZED (
    SELECT doc_id, {_NORMALISED_WORDS} AS words FROM documents
), runs AS (
    SELECT doc_id, place, word,
           list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS run
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
), hits AS (
    SELECT doc_id, item_id, unnest(range(place, place + size)) AS place
    FROM runs JOIN windows ON word = windows.run[1] AND runs.run[:size] = windows.run
), found AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS ids FROM hits GROUP BY 1
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
       sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256, found.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN found USING (doc_id)
"""
