-- Distinct sample-time texts with their instant and Unix seconds.
SELECT timestamp1, try_strptime(regexp_extract(timestamp1, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}'), '%m/%d/%Y %H:%M:%S') AS sample_time, epoch(try_strptime(regexp_extract(timestamp1, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}'), '%m/%d/%Y %H:%M:%S'))::BIGINT AS sample_epoch
FROM (SELECT DISTINCT timestamp1 FROM tag_archive)
