-- Distinct value texts with the number they state.
SELECT value, CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = 'nan' THEN 'nan'::DOUBLE WHEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) IN ('infinity', '+infinity') THEN 'inf'::DOUBLE WHEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = '-infinity' THEN '-inf'::DOUBLE END AS value_double FROM (SELECT DISTINCT value FROM tag_archive)
