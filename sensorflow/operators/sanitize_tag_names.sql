-- Column name per distinct tag name and whether it collides ignoring case.
WITH n AS (SELECT tagname FROM tag_catalog UNION SELECT tagname FROM monitored_tags)
SELECT tagname, replace(tagname, '.', '_') AS clean_name,
  count(*) OVER (PARTITION BY lower(replace(tagname, '.', '_'))) > 1 AS collides
FROM n
