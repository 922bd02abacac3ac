"""Brute-force DuckDB reference implementations of some queries. They expect a ``documents`` table with unique ids."""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts
), passages AS (
    SELECT *, if(position + 49 <= n_words, md5(string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)), NULL) AS passage
    FROM words
), repeats AS (
    SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated FROM passages
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY position ROWS 49 PRECEDING) AS removed FROM repeats
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY position) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), words AS (
    SELECT doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM texts
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY position ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS shingle
    FROM words
    QUALIFY position = 1 OR position + 3 <= n_words
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), common AS (
    SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS n_common
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY ALL
), links AS MATERIALIZED (
    SELECT here, there
    FROM common JOIN sizes a ON a.doc_id = here JOIN sizes b ON b.doc_id = there
    WHERE 100 * n_common >= 85 * (a.n_shingles + b.n_shingles - n_common)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, there FROM reachable JOIN links ON here = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM sizes JOIN reachable USING (doc_id) GROUP BY ALL
"""

REPEATED_LINE_WINDOWS_SQL = r"""
WITH texts AS (
    SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents WHERE text != ''
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number FROM texts
), filled AS (
    SELECT doc_id, number, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content
    FROM lines WHERE content != ''
), runs AS (
    SELECT doc_id, number AS first, lead(number, 2) OVER onward AS last,
        [content, lead(content) OVER onward, lead(content, 2) OVER onward] AS contents
    FROM filled
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
), later AS (
    SELECT * FROM runs WHERE last IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY contents ORDER BY doc_id, first) > 1
), judged AS (
    SELECT *, EXISTS (FROM later WHERE later.doc_id = lines.doc_id AND number BETWEEN first AND last) AS removed
    FROM lines
)
SELECT doc_id, count(line) AS n_lines, count(line) FILTER (removed) AS n_removed_lines,
    coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT removed), '') AS kept_text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""
