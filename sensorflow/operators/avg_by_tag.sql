-- Mean per tag over distinct samples of the whole archive.
SELECT tagname, avg(v) AS avg, count(*) AS samples
FROM (SELECT tagname, CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = 'nan' THEN 'nan'::DOUBLE WHEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) IN ('infinity', '+infinity') THEN 'inf'::DOUBLE WHEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = '-infinity' THEN '-inf'::DOUBLE END AS v FROM (SELECT DISTINCT tagname, timestamp1, value, confidence FROM tag_archive))
WHERE v IS NOT NULL GROUP BY tagname
