-- Summed hits and distinct visitors per host and device.
WITH h AS (SELECT url_host, device, sum(hit_count) AS hits FROM host_counts GROUP BY ALL),
u AS (SELECT url_host, device, count(DISTINCT v) AS users FROM (SELECT url_host, device, unnest(users) AS v FROM host_counts) WHERE v IS NOT NULL GROUP BY ALL)
SELECT h.url_host, h.device, CAST(h.hits AS BIGINT) AS hits, coalesce(u.users, 0) AS users FROM h LEFT JOIN u USING (url_host, device)
