WITH RECURSIVE texts AS MATERIALIZED (
    SELECT row_number() OVER () AS node, text, min(doc_id) AS first_id,
           regexp_extract_all(
               translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               '[^\x20\x09-\x0D]+') AS words
    FROM documents WHERE regexp_matches(text, '[^\x20\x09-\x0D]') GROUP BY text
), shingles AS MATERIALIZED (
    SELECT DISTINCT node,
           string_agg(word, ' ') OVER (
               PARTITION BY node ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS shingle
    FROM (SELECT node, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
          FROM texts)
    QUALIFY place = 0 OR place + 5 <= n
), sizes AS (
    SELECT node, count(*) AS n_shingles FROM shingles GROUP BY node
), links AS MATERIALIZED (
    SELECT a, b
    FROM (SELECT x.node AS a, y.node AS b, count(*) AS shared
          FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL)
    JOIN sizes x ON x.node = a JOIN sizes y ON y.node = b
    WHERE 100 * shared >= 85 * (x.n_shingles + y.n_shingles - shared)
), reach AS (
    SELECT a, b FROM links UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
), classes AS (
    SELECT a AS node, min(first_id) AS least_id FROM reach JOIN texts ON node = b GROUP BY a
)
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, coalesce(least_id, doc_id) AS component_id,
       doc_id IS NOT DISTINCT FROM component_id AS kept
FROM documents LEFT JOIN texts USING (text) LEFT JOIN sizes USING (node) LEFT JOIN classes USING (node)
