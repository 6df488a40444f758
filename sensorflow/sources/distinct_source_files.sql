-- Non-empty drops, once each.
SELECT DISTINCT file_path FROM xml_drops WHERE size_bytes > 0
