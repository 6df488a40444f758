-- Drops repeating the body of an earlier drop (ties by path), with the earliest original.
WITH d AS (SELECT file_path, modified_at, body FROM xml_drops WHERE length(body) > 0)
SELECT c.file_path, arg_min(o.file_path, (o.modified_at, o.file_path)) AS original_path
FROM d c JOIN d o ON o.body = c.body AND (o.modified_at < c.modified_at OR (o.modified_at = c.modified_at AND o.file_path < c.file_path))
GROUP BY c.file_path
