-- Number of window means in the feature row.
WITH hours AS (
  SELECT k, TIMESTAMP '2026-03-08 19:00:00' - k * INTERVAL 1 HOUR AS h FROM range(0, 5) t(k)
), run AS (
  SELECT coalesce(min(k), 5) AS stop FROM hours
  WHERE k >= 1 AND h NOT IN (SELECT DISTINCT make_timestamp(year, month, day, hour, 0, 0) FROM tag_archive)
), lookback AS (
  SELECT a.* FROM tag_archive a
  WHERE make_timestamp(a.year, a.month, a.day, a.hour, 0, 0) IN (SELECT h FROM hours, run WHERE k < run.stop)
    AND CAST(a.processed_timestamp AS TIMESTAMP) <= TIMESTAMP '2026-03-08 19:45:00'
), samples AS (
  SELECT DISTINCT tagname, timestamp1, value, confidence FROM lookback
  WHERE tagname IN (SELECT tagname FROM monitored_tags)
), with_windows AS (
  SELECT s.*, w.windowsec FROM samples s JOIN tag_windows w ON w.tagname = s.tagname
), supported AS (
  SELECT * FROM with_windows WHERE windowsec IN (1, 5, 10, 240)
), parsed AS (
  SELECT *, epoch(try_strptime(regexp_extract(timestamp1, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}'), '%m/%d/%Y %H:%M:%S'))::BIGINT AS st, CASE WHEN regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = 'nan' THEN 'nan'::DOUBLE WHEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) IN ('infinity', '+infinity') THEN 'inf'::DOUBLE WHEN lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) = '-infinity' THEN '-inf'::DOUBLE END AS v,
         epoch(TIMESTAMP '2026-03-08 19:45:00')::BIGINT AS as_of_s
  FROM supported
), timed AS (
  SELECT tagname, windowsec, to_timestamp(st)::TIMESTAMP AS sample_time, value, v FROM parsed
  WHERE windowsec IN (1, 5, 10) AND st IS NOT NULL AND as_of_s - st <= 60 * windowsec
), trailing_means AS (
  SELECT tagname, windowsec, avg(v) AS avg, count(*) AS samples FROM timed WHERE v IS NOT NULL GROUP BY ALL
), long_window AS (
  SELECT tagname, avg(v) AS avg, count(*) AS samples FROM parsed
  WHERE windowsec = 240 AND v IS NOT NULL
  GROUP BY tagname
), unioned AS (
  SELECT tagname, windowsec, avg FROM trailing_means
  UNION ALL SELECT tagname, 240 AS windowsec, avg FROM long_window
), features AS (
  SELECT m.position, u.tagname, replace(u.tagname, '.', '_') AS feature_name, sum(u.avg) AS value, count(*) AS windows
  FROM unioned u JOIN monitored_tags m ON m.tagname = u.tagname GROUP BY ALL
)
SELECT TIMESTAMP '2026-03-08 19:45:00' AS datetimeval, count(*) AS alltagsinperiod FROM unioned HAVING count(*) > 0
