-- Counts and shares of the desktop, mobile and tablet devices per host.
WITH h AS (SELECT url_host, device, sum(hit_count) AS hits FROM host_counts GROUP BY ALL),
u AS (SELECT url_host, device, count(DISTINCT v) AS users FROM (SELECT url_host, device, unnest(users) AS v FROM host_counts) WHERE v IS NOT NULL GROUP BY ALL),
g AS (SELECT DISTINCT url_host, d.device FROM host_counts, (VALUES ('desktop'), ('mobile'), ('tablet')) d(device)),
c AS (SELECT g.url_host, g.device, CAST(coalesce(h.hits, 0) AS BIGINT) AS hits, coalesce(u.users, 0) AS users
      FROM g LEFT JOIN h USING (url_host, device) LEFT JOIN u USING (url_host, device)),
t AS (SELECT *, sum(hits) OVER (PARTITION BY url_host) AS th, sum(users) OVER (PARTITION BY url_host) AS tu FROM c)
SELECT url_host, device, hits, users, CASE WHEN th > 0 THEN hits / th ELSE 0 END AS hit_share,
       CASE WHEN tu > 0 THEN users / tu ELSE 0 END AS user_share,
       ((CASE WHEN th > 0 THEN hits / th ELSE 0 END) + (CASE WHEN tu > 0 THEN users / tu ELSE 0 END)) / 2 AS avg_share
FROM t
