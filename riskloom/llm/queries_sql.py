"""Brute-force DuckDB reference queries for the two exact deduplication jobs, comparing words without hashing."""

import string

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = f"translate(text, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

JACCARD_CLASSES = f"""
    WITH RECURSIVE shingles AS MATERIALIZED (
        SELECT DISTINCT doc_id,
            unnest([array_to_string(words[i : i + 3], ' ') FOR i IN generate_series(1, greatest(len(words) - 3, 1))])
                AS shingle
        FROM (SELECT doc_id, {_WORDS_SQL.format(_LOWER_SQL)} AS words FROM documents) WHERE len(words) > 0
    ), sizes AS MATERIALIZED (
        SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
    ), held AS MATERIALIZED (FROM shingles JOIN sizes USING (doc_id)),
    links AS MATERIALIZED (
        SELECT a.doc_id, b.doc_id AS other FROM held a JOIN held b ON a.shingle = b.shingle AND a.doc_id != b.doc_id
        GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
    ), reached AS (
        SELECT doc_id, doc_id AS root FROM sizes
        UNION SELECT other, root FROM reached JOIN links USING (doc_id) WHERE root < other
    )
    SELECT doc_id, n AS n_shingles, (SELECT min(root) FROM reached WHERE doc_id = sizes.doc_id) AS component_id,
        (SELECT count(*) FROM links WHERE doc_id = sizes.doc_id) AS n_links
    FROM sizes"""

REPEAT_REPORT = f"""
    WITH words AS MATERIALIZED (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
        FROM (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents)
    ), windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
        QUALIFY count(*) OVER ahead = 20
    ), repeats AS (FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1),
    removed AS (SELECT DISTINCT doc_id, unnest(range(place, place + 20)) AS place, true AS gone FROM repeats)
    SELECT doc_id, count(word) AS n_words, count(gone) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (gone IS NULL), '')) AS kept_sha256
    FROM documents LEFT JOIN words USING (doc_id) LEFT JOIN removed USING (doc_id, place) GROUP BY doc_id"""
