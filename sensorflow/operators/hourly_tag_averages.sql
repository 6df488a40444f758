-- Per tag and sample hour: count, mean, min, max of distinct samples.
SELECT tagname, date_trunc('hour', t) AS sample_hour, count(*) AS samples, avg(v) AS avg, min(v) AS min_value, max(v) AS max_value
FROM (SELECT tagname, try_strptime(regexp_extract(timestamp1, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}'), '%m/%d/%Y %H:%M:%S') AS t, CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = 'nan' THEN 'nan'::DOUBLE WHEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) IN ('infinity', '+infinity') THEN 'inf'::DOUBLE WHEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = '-infinity' THEN '-inf'::DOUBLE END AS v FROM (SELECT DISTINCT tagname, timestamp1, value, confidence FROM tag_archive))
WHERE t IS NOT NULL AND v IS NOT NULL GROUP BY ALL
