"""DuckDB reference queries for the ``jobs`` whose results don't depend on a hashing scheme or trained model."""

_LOWER_CASED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_COMPONENTS = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all({_LOWER_CASED}, '[^\x20\x09-\x0D]+') AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i : i + 1], ' ')
                                  FOR i IN range(1, if(len(words) = 1, 2, len(words)))]) AS shingles
    FROM worded
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT reached.doc_id, links.other FROM reached JOIN links ON links.doc_id = reached.other
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(other) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

_INDEX_WORDS = rf"regexp_extract_all({_LOWER_CASED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"

BENCHMARK_OVERLAP = f"""
WITH texts AS (
    SELECT doc_id, {_INDEX_WORDS} AS words FROM documents
), windows AS (
    SELECT item_id, least(len(words), 10) AS width, array_to_string(words[i : i + 9], ' ') AS phrase
    FROM (SELECT item_id, {_INDEX_WORDS} AS words FROM benchmark), range(1, greatest(len(words) - 8, 2)) AS starts(i)
    WHERE len(words) > 0
), stretches AS (
    SELECT doc_id, width, unnest(range(1, len(words) - width + 2)) AS start,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS phrase
    FROM texts, (SELECT DISTINCT width FROM windows)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS position
    FROM stretches JOIN windows USING (width, phrase)
)
SELECT doc_id, n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           if(payload_bytes >= 1000, nullif(max(page_id) OVER (PARTITION BY html), page_id), NULL) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest, if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM payloads
"""

COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array({_LOWER_CASED}, '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
), worded AS (
    SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces
), counts AS (
    SELECT lang, words, count(*) AS f
    FROM (SELECT lang, unnest([words[i : i + size - 1] FOR i IN range(1, len(words) - size + 2)]) AS words
          FROM worded, range(1, 4) sizes(size))
    GROUP BY ALL
), candidates AS (
    FROM counts WHERE len(words) > 1 AND f >= 10
), cuts AS (
    SELECT whole.lang, whole.words, whole.f AS a, head.f AS l, rest.f AS r,
           (1000000::HUGEINT * whole.f * whole.f // (head.f::HUGEINT * rest.f))::BIGINT AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM candidates) whole
    JOIN counts head ON head.lang = whole.lang AND head.words = whole.words[: k]
    JOIN counts rest ON rest.lang = whole.lang AND rest.words = whole.words[k + 1 :]
    QUALIFY row_number() OVER (PARTITION BY whole.lang, whole.words ORDER BY score, k) = 1
), enclosed AS (
    SELECT lang, unnest([words[: 2], words[2 :]]) AS words, f FROM candidates WHERE len(words) = 3
), kept AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM cuts ANTI JOIN enclosed ON enclosed.lang = cuts.lang AND enclosed.words = cuts.words AND 100 * f >= 50 * a
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM kept JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM worded GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
