-- Feature row at every replay request; requests sharing an instant share values.
WITH instants AS (SELECT DISTINCT CAST(as_of AS TIMESTAMP) AS t FROM replay_times),
present AS (SELECT DISTINCT make_timestamp(year, month, day, hour, 0, 0) AS h FROM tag_archive),
cand AS (SELECT i.t, r.k, date_trunc('hour', i.t) - r.k * INTERVAL 1 HOUR AS h FROM instants i, range(0, 5) r(k)),
stops AS (SELECT t, coalesce(min(k) FILTER (WHERE k >= 1 AND h NOT IN (SELECT h FROM present)), 5) AS stop FROM cand GROUP BY t),
lookback AS (SELECT c.t, c.h FROM cand c JOIN stops s ON s.t = c.t WHERE c.k < s.stop),
samples AS (
  SELECT DISTINCT l.t, a.tagname, a.timestamp1, a.value, a.confidence
  FROM lookback l JOIN tag_archive a ON make_timestamp(a.year, a.month, a.day, a.hour, 0, 0) = l.h
  WHERE CAST(a.processed_timestamp AS TIMESTAMP) <= l.t AND a.tagname IN (SELECT tagname FROM monitored_tags)
),
parsed AS (
  SELECT s.t, s.tagname, w.windowsec, epoch(try_strptime(regexp_extract(s.timestamp1, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}'), '%m/%d/%Y %H:%M:%S'))::BIGINT AS st, CASE WHEN regexp_full_match(regexp_replace(s.value, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast(regexp_replace(s.value, '^\s+|\s+$', '', 'g') AS DOUBLE) WHEN lower(regexp_replace(s.value, '^\s+|\s+$', '', 'g')) = 'nan' THEN 'nan'::DOUBLE WHEN lower(regexp_replace(s.value, '^\s+|\s+$', '', 'g')) IN ('infinity', '+infinity') THEN 'inf'::DOUBLE WHEN lower(regexp_replace(s.value, '^\s+|\s+$', '', 'g')) = '-infinity' THEN '-inf'::DOUBLE END AS v,
         floor(epoch(s.t))::BIGINT AS as_of_s
  FROM samples s JOIN tag_windows w ON w.tagname = s.tagname WHERE w.windowsec IN (1, 5, 10, 240)
),
means AS (
  SELECT t, tagname, windowsec, avg(v) AS avg FROM parsed
  WHERE v IS NOT NULL AND (windowsec = 240 OR (st IS NOT NULL AND as_of_s - st <= 60 * windowsec)) GROUP BY t, tagname, windowsec
)
, wide AS (
SELECT m.t AS datetimeval,
  sum(m.avg) FILTER (WHERE m.tagname = 'K.52RY1832') AS "K_52RY1832",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.24CY1765.TOT') AS "K_24CY1765_TOT",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.26EV6590.PV') AS "K_26EV6590_PV",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.26PI5793B') AS "K_26PI5793B",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.61SI7825') AS "K_61SI7825",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.48CY1657A') AS "K_48CY1657A",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.43PC8159') AS "K_43PC8159",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.40LI7758') AS "K_40LI7758",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.41TC5709.PV') AS "K_41TC5709_PV",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.46TI1339.PV') AS "K_46TI1339_PV",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.41LI6593') AS "K_41LI6593",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.24FC4077B') AS "K_24FC4077B",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.52TC9810.PV') AS "K_52TC9810_PV",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.40CY5880') AS "K_40CY5880",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.52PC1899.OUT') AS "K_52PC1899_OUT",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.26PI1682.TOT') AS "K_26PI1682_TOT",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.30FT3057') AS "K_30FT3057",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.52LC8815') AS "K_52LC8815",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.52RY2744') AS "K_52RY2744",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.46LC3702') AS "K_46LC3702",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.48LI7680') AS "K_48LI7680",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.43EV4070A') AS "K_43EV4070A",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.26RY5722.PV') AS "K_26RY5722_PV",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.30TI9439.OUT') AS "K_30TI9439_OUT",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.48ZT5922B') AS "K_48ZT5922B",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.52CY2789.OUT') AS "K_52CY2789_OUT",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.43TI6497') AS "K_43TI6497",
  sum(m.avg) FILTER (WHERE m.tagname = 'K.99ZZ0000.OLD') AS "K_99ZZ0000_OLD",
  year(m.t)::INTEGER AS ts_year, month(m.t)::INTEGER AS ts_month, day(m.t)::INTEGER AS ts_day,
  hour(m.t)::INTEGER AS ts_hour, minute(m.t)::INTEGER AS ts_minute, count(*) AS alltagsinperiod
FROM means m GROUP BY m.t
)
SELECT r.replay_id, w.* FROM replay_times r JOIN wide w ON w.datetimeval = CAST(r.as_of AS TIMESTAMP)
