WITH docs AS ({{document_words}}),
words AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs),
windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)),
repeats AS (SELECT *, width = 35 AND count(*) OVER (PARTITION BY passage) > 1 AS repeats FROM windows),
judged AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS gone
    FROM repeats)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM docs LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
