-- Latest arrival and latest valid sample time per catalog name.
SELECT c.tagname, max(CAST(a.processed_timestamp AS TIMESTAMP)) AS last_arrival, max(try_strptime(regexp_extract(a.timestamp1, '^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{1,2}:\d{1,2}'), '%m/%d/%Y %H:%M:%S')) AS last_sample
FROM (SELECT DISTINCT tagname FROM tag_catalog) c LEFT JOIN tag_archive a ON a.tagname = c.tagname
GROUP BY c.tagname
