-- Samples filed under a later hour than measured, or dated after arrival.
SELECT tagname, timestamp1, processed_timestamp, t AS sample_time,
  CASE WHEN t < make_timestamp(year, month, day, hour, 0, 0) THEN 'late' ELSE 'future' END AS kind,
  floor(date_diff('microsecond', t, CAST(processed_timestamp AS TIMESTAMP)) / 1000000)::BIGINT AS delay_seconds
FROM (SELECT *, try_strptime(regexp_extract(timestamp1, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}'), '%m/%d/%Y %H:%M:%S') AS t FROM tag_archive)
WHERE t IS NOT NULL AND (t < make_timestamp(year, month, day, hour, 0, 0) OR t > CAST(processed_timestamp AS TIMESTAMP))
