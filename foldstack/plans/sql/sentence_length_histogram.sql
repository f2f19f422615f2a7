-- Equal-width 20-bin histogram of sentence lengths in tokens.
WITH u AS (SELECT len(tokens)::DOUBLE AS v FROM tagged_sentences),
l AS (SELECT min(v) AS lo, max(v) AS hi FROM u),
b AS (SELECT CASE WHEN l.hi = l.lo THEN 0 ELSE (SELECT max(k) FROM range(0, 20) r(k) WHERE l.lo + k * ((l.hi - l.lo) / 20) <= u.v) END AS bin FROM u, l),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY ALL)
SELECT CAST(k AS INTEGER) AS bin, lo + k * ((hi - lo) / 20) AS lo_edge, lo + (k + 1) * ((hi - lo) / 20) AS hi_edge, coalesce(c.n, 0) AS n
FROM l, range(0, 20) r(k) LEFT JOIN c ON c.bin = k
