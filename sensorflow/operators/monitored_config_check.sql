-- Problems of the allow-list against catalog and windows.
WITH n AS (SELECT tagname FROM tag_catalog UNION SELECT tagname FROM monitored_tags),
collide AS (SELECT tagname FROM n QUALIFY count(*) OVER (PARTITION BY lower(replace(tagname, '.', '_'))) > 1),
w AS (SELECT tagname, count(*) AS n, max(CASE WHEN windowsec NOT IN (1, 5, 10, 240) THEN 1 ELSE 0 END) AS unsupported FROM tag_windows GROUP BY tagname),
p AS (
  SELECT m.position, m.tagname, 'not_in_catalog' AS problem FROM monitored_tags m WHERE m.tagname NOT IN (SELECT tagname FROM tag_catalog)
  UNION ALL SELECT m.position, m.tagname, 'no_window' FROM monitored_tags m WHERE m.tagname NOT IN (SELECT tagname FROM tag_windows)
  UNION ALL SELECT m.position, m.tagname, 'unsupported_window' FROM monitored_tags m JOIN w USING (tagname) WHERE w.unsupported = 1
  UNION ALL SELECT m.position, m.tagname, 'two_windows' FROM monitored_tags m JOIN w USING (tagname) WHERE w.n > 1
  UNION ALL SELECT m.position, m.tagname, 'name_collision' FROM monitored_tags m WHERE m.tagname IN (SELECT tagname FROM collide)
)
SELECT position, tagname, problem FROM p
