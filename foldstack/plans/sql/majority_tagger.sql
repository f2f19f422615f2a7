-- Accuracy in percent of tagging every token with the most common tag.
WITH tk AS (SELECT sentence_id, unnest(tokens) AS t FROM tagged_sentences),
tg AS (SELECT t.tag AS tag, count(*) AS n FROM tk WHERE t.tag IS NOT NULL GROUP BY ALL),
top AS (SELECT tag, n FROM tg ORDER BY n DESC, tag LIMIT 1)
SELECT tag, (SELECT count(*) FROM tk) AS n_tokens, round_even(100.0 * n / (SELECT count(*) FROM tk), 3) AS accuracy_pct FROM top
