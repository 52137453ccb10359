WITH RECURSIVE docs AS ({{document_words}}),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS shingle, count(*) OVER ahead AS width
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)),
shingles AS (
    SELECT DISTINCT doc_id,
           translate(shingle, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS shingle
    FROM windows
    WHERE width = 4 OR place = 1),
sizes AS (SELECT doc_id, count(shingle) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY 1),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach AS (
    SELECT doc_id, doc_id AS reached FROM docs
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, size AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id)
GROUP BY ALL
