-- Quoted names of run-log lines after the first, normalised, with collisions flagged.
WITH r AS (SELECT DISTINCT unnest(regexp_extract_all(line, '''([^'']*)''', 1)) AS raw_name FROM model_log_lines WHERE line_no > 1),
c AS (SELECT raw_name, regexp_replace(replace(replace(replace(lower(raw_name), '(', '_'), ')', ''), '.', '_'), '(\d)_(\d)', '\1\2', 'g') AS clean_name FROM r)
SELECT raw_name, clean_name, count(*) OVER (PARTITION BY clean_name) > 1 AS collision FROM c
