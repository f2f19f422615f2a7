-- The most frequent word within the most frequent tag.
WITH tk AS (SELECT sentence_id, unnest(tokens) AS t FROM tagged_sentences),
tg AS (SELECT t.tag AS tag, count(*) AS n FROM tk WHERE t.tag IS NOT NULL GROUP BY ALL),
top AS (SELECT tag, n AS tag_count FROM tg ORDER BY n DESC, tag LIMIT 1),
w AS (SELECT lower(t.word) AS word, count(*) AS n FROM tk WHERE t.tag = (SELECT tag FROM top) AND t.word IS NOT NULL GROUP BY ALL),
tw AS (SELECT word, n AS word_count FROM w ORDER BY n DESC, word LIMIT 1)
SELECT tag, tag_count, word, word_count FROM top, tw
