-- The ten most frequent lower-cased words of every tag.
WITH tk AS (SELECT unnest(tokens) AS t FROM tagged_sentences),
c AS (SELECT t.tag AS tag, lower(t.word) AS word, count(*) AS n FROM tk
      WHERE t.tag IS NOT NULL AND t.word IS NOT NULL GROUP BY ALL),
r AS (SELECT tag, CAST(row_number() OVER (PARTITION BY tag ORDER BY n DESC, word) AS INTEGER) AS rank, word, n FROM c)
SELECT tag, rank, word, n FROM r WHERE rank <= 10
