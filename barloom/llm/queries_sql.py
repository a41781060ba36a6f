"""DuckDB reference SQL for the parts of the corpus queries that plain SQL can express. Tests compare against it."""

# The columns of ``document_quality`` that do not depend on the model.
TEXT_COUNTS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words FROM documents
), windows AS (
    SELECT doc_id, start, count(*) OVER (PARTITION BY doc_id, words[start:start + 4]) AS times
    FROM (SELECT doc_id, words, unnest(range(1, len(words) - 3)) AS start FROM texts)
), repeats AS (
    SELECT doc_id, count(DISTINCT place) AS repeated
    FROM (SELECT doc_id, unnest(range(start, start + 5)) AS place FROM windows WHERE times > 1)
    GROUP BY doc_id
), lined AS (
    SELECT *, [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM texts
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(repeated, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM lined LEFT JOIN repeats USING (doc_id)
"""

# The ``doc_id`` and ``removed_lines`` of ``deduplicated_lines``, one row per removed line.
REMOVED_LINES_SQL = r"""
WITH lines AS (
    SELECT * FROM (
        SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) - 1 AS line_no
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents)
    ) WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
), pairs AS (
    SELECT *, lead(line) OVER in_document AS next_line, lead(line_no) OVER in_document AS next_no
    FROM lines WINDOW in_document AS (PARTITION BY doc_id ORDER BY line_no)
), later AS (
    SELECT doc_id, line_no, next_no FROM pairs WHERE next_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line, next_line ORDER BY doc_id, line_no) > 1
    UNION ALL
    SELECT doc_id, line_no, line_no FROM lines
    WHERE length(line) >= 50 OR line IN (
        SELECT line FROM lines WHERE len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) > 1
        GROUP BY line HAVING count(DISTINCT doc_id) >= 3
    )
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY doc_id, line_no) > 1
)
SELECT DISTINCT doc_id, unnest(range(line_no, next_no + 1))::INTEGER AS line FROM later
"""

# The exact nearest neighbours that ``nearest_embeddings`` approximates.
EXACT_NEIGHBOURS_SQL = """
WITH usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x != 0]) > 0
), scored AS (
    SELECT asked.vec_id AS query_id, other.vec_id, list_dot_product(asked.vector, other.vector) AS score
    FROM usable AS asked JOIN usable AS other ON other.vec_id != asked.vec_id
    WHERE asked.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

# The columns of ``url_verdicts`` that do not depend on the classifier.
MATCHED_URL_RULES_SQL = """
WITH parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(domain, prefix) AS (VALUES ('net', '/'), ('example.net', '/en/'), ('example.com', '/de/'), ('org', '/fr/'))
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY ALL
"""
