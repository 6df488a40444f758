-- Rows and tags written by each arrival batch.
SELECT processed_timestamp, count(*) AS rows, count(DISTINCT tagname) AS tags, min(make_timestamp(year, month, day, hour, 0, 0)) AS hour_start
FROM tag_archive GROUP BY processed_timestamp
