-- Archive rows with no sample time, no numeric value, or both.
SELECT tagno, tagname, timestamp1, value, confidence, processed_timestamp,
  CASE WHEN t IS NULL AND v IS NULL THEN 'both' WHEN t IS NULL THEN 'time' ELSE 'value' END AS problem
FROM (SELECT *, try_strptime(regexp_extract(timestamp1, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}'), '%m/%d/%Y %H:%M:%S') AS t, CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = 'nan' THEN 'nan'::DOUBLE WHEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) IN ('infinity', '+infinity') THEN 'inf'::DOUBLE WHEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = '-infinity' THEN '-inf'::DOUBLE END AS v FROM tag_archive)
WHERE t IS NULL OR v IS NULL
