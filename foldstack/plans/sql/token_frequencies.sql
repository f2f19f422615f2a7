-- Token counts of lower-cased words and of tags.
SELECT 'word' AS kind, lower(t.word) AS token, count(*) AS n FROM (SELECT sentence_id, unnest(tokens) AS t FROM tagged_sentences) WHERE t.word IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'tag', t.tag, count(*) FROM (SELECT sentence_id, unnest(tokens) AS t FROM tagged_sentences) WHERE t.tag IS NOT NULL GROUP BY ALL
