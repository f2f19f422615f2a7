-- Word and tag vocabularies with padding and unknown entries.
WITH tk AS (SELECT sentence_id, unnest(tokens) AS t FROM tagged_sentences),
w AS (SELECT t.word AS token, count(*) AS n FROM tk WHERE t.word IS NOT NULL GROUP BY ALL HAVING count(*) >= 3),
g AS (SELECT t.tag AS token, count(*) AS n FROM tk WHERE t.tag IS NOT NULL GROUP BY ALL)
SELECT 'word' AS kind, '<pad>' AS token, 0 AS id, NULL::BIGINT AS n
UNION ALL SELECT 'word', '<unk>', 1, NULL
UNION ALL SELECT 'tag', '<pad>', 0, NULL
UNION ALL SELECT 'word', token, CAST(row_number() OVER (ORDER BY n DESC, token) + 1 AS INTEGER), n FROM w
UNION ALL SELECT 'tag', token, CAST(row_number() OVER (ORDER BY n DESC, token) AS INTEGER), n FROM g
