-- Missing arrival hours inside the archive span, the publishing hours they shorten and what they hide.
WITH hours AS (
  SELECT make_timestamp(year, month, day, hour, 0, 0) AS hour_start, count(*) AS rows
  FROM tag_archive GROUP BY year, month, day, hour
), every AS (
  SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM hours
), missing AS (
  SELECT hour_start AS missing_hour FROM every WHERE hour_start NOT IN (SELECT hour_start FROM hours)
)
SELECT m.missing_hour, m.missing_hour + INTERVAL 1 HOUR AS affected_from, m.missing_hour + INTERVAL 3 HOUR AS affected_until,
  count(h.rows) AS hidden_hours, coalesce(sum(h.rows), 0)::BIGINT AS hidden_rows
FROM missing m
LEFT JOIN hours h ON h.hour_start BETWEEN m.missing_hour - INTERVAL 3 HOUR AND m.missing_hour - INTERVAL 1 HOUR
GROUP BY m.missing_hour
