"""Reference DuckDB queries for the output columns that can be expressed in plain SQL.

The tests compare the Spark query results against these.
"""

_LOWERED = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

TEXTS_WITHOUT_BOILERPLATE = """
WITH pages AS MATERIALIZED (
    SELECT row_number() OVER () AS page, doc_id, source, text, string_split(text, chr(10)) AS parts,
           count(*) OVER (PARTITION BY source) AS site_pages
    FROM documents
), lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS bare
    FROM (SELECT page, source, site_pages,
                 unnest(parts) AS line, generate_subscripts(parts, 1) AS place FROM pages)
), judged AS (
    SELECT *, bare != '' AND seen >= 3 AND seen / site_pages > 0.01 AS dropped
    FROM (SELECT *, count(DISTINCT page) OVER (PARTITION BY source, bare) AS seen FROM lines)
), cleaned AS (
    SELECT page, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
           coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') AS text
    FROM judged GROUP BY page
)
SELECT doc_id, source, cleaned.text,
       coalesce(n_lines, 0) AS n_lines, coalesce(n_dropped, 0) AS n_dropped
FROM pages LEFT JOIN cleaned USING (page)
"""

SOURCE_TARGETS = r"""
WITH sized AS (
    SELECT doc_id, source,
           len(regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
), sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
           [5, 2, 1][1 + (row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3] AS weight
    FROM sized GROUP BY source
), levels AS (
    SELECT (sum(source_size) OVER () - 3 * (sum(source_size) OVER so_far - source_size))
           / (sum(weight) OVER () - sum(weight) OVER so_far + weight) AS level
    FROM sources
    WINDOW so_far AS (ORDER BY source_size / weight, source ROWS UNBOUNDED PRECEDING)
)
SELECT doc_id, size, source_size,
       least(3 * source_size, weight * (SELECT max(level) FROM levels))::DOUBLE AS target
FROM sized JOIN sources ON sized.source IS NOT DISTINCT FROM sources.source
"""

LICENSE_NAME_PLACES = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), labelled AS (
    SELECT doc_id, len(words) AS n_words,
           [CASE WHEN words[n + 1:n + 4] = ['gnu', 'general', 'public', 'license'] THEN 'gpl'
                 WHEN words[n + 1:n + 2] = ['apache', 'license'] THEN 'apache'
                 WHEN words[n + 1:n + 2] = ['cc', 'by'] THEN 'cc-by'
                 WHEN words[n + 1:n + 2] = ['mit', 'license'] THEN 'mit'
            END FOR n IN range(len(words))] AS labels
    FROM texts
), placed AS (
    SELECT *, [n FOR n IN range(n_words) IF labels[n + 1] IS NOT NULL] AS places FROM labelled
)
SELECT doc_id, n_words, len(places) AS n_base, places[1] AS first_word, places[-1] AS last_word,
       coalesce(array_to_string(list_sort(list_distinct(labels)), ','), '') AS base_labels
FROM placed
"""
