-- Image files with split and parent-folder label; non-images left out.
SELECT image_id, path, regexp_extract(path, '/data/scenes/([^/]+)/', 1) AS split,
       CASE WHEN regexp_extract(path, '/data/scenes/([^/]+)/', 1) IN ('train', 'test') THEN lower(regexp_extract(path, '/([^/]+)/[^/]+$', 1)) END AS label
FROM image_files WHERE lower(path) LIKE '%.jpg'
