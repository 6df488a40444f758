-- Feature row at 2026-03-08 19:45:00 UTC, live-job reading (gap rule, future samples count, 240-minute tags untimed).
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
), parsed AS (
  SELECT s.tagname, w.windowsec,
         epoch(try_strptime(regexp_extract(s.timestamp1, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}'), '%m/%d/%Y %H:%M:%S'))::BIGINT AS st,
         CASE WHEN regexp_full_match(regexp_replace(s.value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(s.value, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN lower(regexp_replace(s.value, '^\s+|\s+$', '', 'g')) = 'nan' THEN 'nan'::DOUBLE WHEN lower(regexp_replace(s.value, '^\s+|\s+$', '', 'g')) IN ('infinity', '+infinity') THEN 'inf'::DOUBLE WHEN lower(regexp_replace(s.value, '^\s+|\s+$', '', 'g')) = '-infinity' THEN '-inf'::DOUBLE END AS v,
         epoch(TIMESTAMP '2026-03-08 19:45:00')::BIGINT AS as_of_s
  FROM samples s JOIN tag_windows w ON w.tagname = s.tagname
  WHERE w.windowsec IN (1, 5, 10, 240)
), means AS (
  SELECT tagname, windowsec, avg(v) AS avg FROM parsed
  WHERE v IS NOT NULL AND (windowsec = 240 OR (st IS NOT NULL AND as_of_s - st <= 60 * windowsec))
  GROUP BY tagname, windowsec
)
SELECT TIMESTAMP '2026-03-08 19:45:00' AS datetimeval,
  sum(avg) FILTER (WHERE tagname = 'K.52RY1832') AS "K_52RY1832",
  sum(avg) FILTER (WHERE tagname = 'K.24CY1765.TOT') AS "K_24CY1765_TOT",
  sum(avg) FILTER (WHERE tagname = 'K.26EV6590.PV') AS "K_26EV6590_PV",
  sum(avg) FILTER (WHERE tagname = 'K.26PI5793B') AS "K_26PI5793B",
  sum(avg) FILTER (WHERE tagname = 'K.61SI7825') AS "K_61SI7825",
  sum(avg) FILTER (WHERE tagname = 'K.48CY1657A') AS "K_48CY1657A",
  sum(avg) FILTER (WHERE tagname = 'K.43PC8159') AS "K_43PC8159",
  sum(avg) FILTER (WHERE tagname = 'K.40LI7758') AS "K_40LI7758",
  sum(avg) FILTER (WHERE tagname = 'K.41TC5709.PV') AS "K_41TC5709_PV",
  sum(avg) FILTER (WHERE tagname = 'K.46TI1339.PV') AS "K_46TI1339_PV",
  sum(avg) FILTER (WHERE tagname = 'K.41LI6593') AS "K_41LI6593",
  sum(avg) FILTER (WHERE tagname = 'K.24FC4077B') AS "K_24FC4077B",
  sum(avg) FILTER (WHERE tagname = 'K.52TC9810.PV') AS "K_52TC9810_PV",
  sum(avg) FILTER (WHERE tagname = 'K.40CY5880') AS "K_40CY5880",
  sum(avg) FILTER (WHERE tagname = 'K.52PC1899.OUT') AS "K_52PC1899_OUT",
  sum(avg) FILTER (WHERE tagname = 'K.26PI1682.TOT') AS "K_26PI1682_TOT",
  sum(avg) FILTER (WHERE tagname = 'K.30FT3057') AS "K_30FT3057",
  sum(avg) FILTER (WHERE tagname = 'K.52LC8815') AS "K_52LC8815",
  sum(avg) FILTER (WHERE tagname = 'K.52RY2744') AS "K_52RY2744",
  sum(avg) FILTER (WHERE tagname = 'K.46LC3702') AS "K_46LC3702",
  sum(avg) FILTER (WHERE tagname = 'K.48LI7680') AS "K_48LI7680",
  sum(avg) FILTER (WHERE tagname = 'K.43EV4070A') AS "K_43EV4070A",
  sum(avg) FILTER (WHERE tagname = 'K.26RY5722.PV') AS "K_26RY5722_PV",
  sum(avg) FILTER (WHERE tagname = 'K.30TI9439.OUT') AS "K_30TI9439_OUT",
  sum(avg) FILTER (WHERE tagname = 'K.48ZT5922B') AS "K_48ZT5922B",
  sum(avg) FILTER (WHERE tagname = 'K.52CY2789.OUT') AS "K_52CY2789_OUT",
  sum(avg) FILTER (WHERE tagname = 'K.43TI6497') AS "K_43TI6497",
  sum(avg) FILTER (WHERE tagname = 'K.99ZZ0000.OLD') AS "K_99ZZ0000_OLD",
  year(TIMESTAMP '2026-03-08 19:45:00')::INTEGER AS ts_year, month(TIMESTAMP '2026-03-08 19:45:00')::INTEGER AS ts_month,
  day(TIMESTAMP '2026-03-08 19:45:00')::INTEGER AS ts_day, hour(TIMESTAMP '2026-03-08 19:45:00')::INTEGER AS ts_hour,
  minute(TIMESTAMP '2026-03-08 19:45:00')::INTEGER AS ts_minute, count(*) AS alltagsinperiod
FROM means
HAVING count(*) > 0
