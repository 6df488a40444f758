-- Archive rows of the lookback hours at 2026-03-08 19:45:00 that arrived by then.
WITH hours AS (
  SELECT k, TIMESTAMP '2026-03-08 19:00:00' - k * INTERVAL 1 HOUR AS h FROM range(0, 5) t(k)
), run AS (
  SELECT coalesce(min(k), 5) AS stop FROM hours
  WHERE k >= 1 AND h NOT IN (SELECT DISTINCT make_timestamp(year, month, day, hour, 0, 0) FROM tag_archive)
), lookback AS (
  SELECT a.* FROM tag_archive a
  WHERE make_timestamp(a.year, a.month, a.day, a.hour, 0, 0) IN (SELECT h FROM hours, run WHERE k < run.stop)
    AND CAST(a.processed_timestamp AS TIMESTAMP) <= TIMESTAMP '2026-03-08 19:45:00'
)
SELECT * FROM lookback
