"""Brute-force DuckDB reference queries for the results of ``jobs``, run over views of the input tables."""

_LOWERCASE_TEXT_EXPR = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

NEAR_DUPLICATE_CLASSES_SQL = rf"""
WITH RECURSIVE
words AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x20\x09-\x0D]+') AS w FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0),
sizes AS MATERIALIZED (
    SELECT doc_id, count(s) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (SELECT a.doc_id AS x, b.doc_id AS y, count(*) AS n FROM shingles a JOIN shingles b USING (s) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT x, y FROM shared JOIN sizes a ON a.doc_id = x JOIN sizes b ON b.doc_id = y
    WHERE 100 * n >= 85 * (a.n_shingles + b.n_shingles - n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, y FROM reached JOIN links ON x = other)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles
"""

BENCHMARK_CONTAMINATION_SQL = rf"""
WITH
texts AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w FROM documents),
items AS (
    SELECT item_id, regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w, least(len(w), 10) AS n
    FROM benchmark),
windows AS MATERIALIZED (
    SELECT item_id, n, unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS passage
    FROM items WHERE n > 0),
passages AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS first_word,
           unnest([array_to_string(w[i:i + n - 1], ' ') FOR i IN range(1, len(w) - n + 2)]) AS passage
    FROM texts JOIN (SELECT DISTINCT n FROM windows) ON n <= len(w)),
hits AS (
    SELECT doc_id, CAST(item_id AS VARCHAR) AS item, unnest(range(first_word, first_word + n)) AS word
    FROM passages JOIN windows USING (n, passage))
SELECT doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(word) > 0 AS contaminated
FROM (SELECT doc_id, len(w) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words
"""

REPEATS_REMOVED_SQL = r"""
WITH
texts AS MATERIALIZED (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents),
words AS MATERIALIZED (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM texts),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
    QUALIFY count(*) OVER ahead = 13),
repeated AS (SELECT doc_id, place FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY passage)),
covered AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeated),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id)
SELECT doc_id, len(w) AS n_words, len(w) - coalesce(n_kept, 0) AS n_removed, sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""

SOURCE_DIFFERENCES_SQL = rf"""
WITH
texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
           regexp_extract_all({_LOWERCASE_TEXT_EXPR}, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
    FROM documents),
uses AS MATERIALIZED (SELECT doc, lang, source, unnest(terms) AS term FROM texts),
sources AS MATERIALIZED (SELECT DISTINCT lang, source FROM texts),
kept AS (SELECT lang, term, count(*) AS total FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
counts AS (
    SELECT lang, source, term, total, count(doc) AS n
    FROM sources JOIN kept USING (lang) LEFT JOIN uses USING (lang, source, term) GROUP BY ALL),
shares AS MATERIALIZED (
    SELECT *, 1 + 1000000000::HUGEINT * (n + 1) // sum(n + 1) OVER own AS p,
              1 + 1000000000::HUGEINT * (total + 1) // sum(total + 1) OVER own AS q
    FROM counts WINDOW own AS (PARTITION BY lang, source)),
distances AS (
    SELECT lang, a.source, b.source AS item, (a.p - b.p) * (a.p - b.p) // b.p AS f
    FROM shares a JOIN shares b USING (lang, term)
    UNION ALL SELECT lang, a.source, b.source, 0 FROM sources a JOIN sources b USING (lang)),
parts AS (
    SELECT lang, source, 'pair' AS part, item, sum(f) AS value FROM distances WHERE source != item GROUP BY ALL
    UNION ALL SELECT lang, source, 'term', term, (p - q) * (p - q) // q FROM shares WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INTEGER) AS rank
FROM parts QUALIFY part = 'pair' OR rank <= 200
"""

TOP_COLLOCATIONS_SQL = rf"""
WITH
pieces AS MATERIALIZED (
    SELECT coalesce(lang, 'und') AS lang,
           regexp_extract_all(unnest(regexp_split_to_array({_LOWERCASE_TEXT_EXPR}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS w
    FROM documents),
runs AS (
    SELECT lang, unnest(flatten([[w[i:i + k - 1] FOR i IN range(1, len(w) - k + 2)] FOR k IN [1, 2, 3, 4]])) AS words
    FROM pieces),
counts AS MATERIALIZED (SELECT lang, words, count(*) AS f FROM runs GROUP BY ALL),
candidates AS MATERIALIZED (
    SELECT lang, words, array_to_string(words, ' ') AS phrase, f AS a FROM counts WHERE len(words) > 1 AND f >= 30),
free AS (
    SELECT * FROM candidates c WHERE NOT EXISTS (
        FROM candidates longer
        WHERE longer.lang = c.lang AND len(longer.words) > len(c.words) AND 100 * longer.a >= 80 * c.a
          AND contains(' ' || longer.phrase || ' ', ' ' || c.phrase || ' '))),
cuts AS (
    SELECT c.lang, phrase, a, head.f AS l, rest.f AS r, CAST(2000000::HUGEINT * a // (l + r) AS BIGINT) AS score
    FROM (SELECT *, unnest(range(1, len(words))) AS k FROM free) c
    JOIN counts head ON head.lang = c.lang AND head.words = c.words[:k]
    JOIN counts rest ON rest.lang = c.lang AND rest.words = c.words[k + 1:]
    QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
       phrase, a, l, r, n, score
FROM cuts JOIN (SELECT lang, CAST(sum(len(w)) AS BIGINT) AS n FROM pieces GROUP BY lang) USING (lang)
QUALIFY rank <= 2000
"""
