-- Rows and distinct tags per arrival hour.
SELECT make_timestamp(year, month, day, hour, 0, 0) AS hour_start, count(*) AS rows, count(DISTINCT tagname) AS tags
FROM tag_archive GROUP BY year, month, day, hour
