-- Drops landed within 3600 s before 2026-03-09 00:00:00 UTC, bounds included.
SELECT file_path, modified_at FROM xml_drops
WHERE modified_at >= TIMESTAMPTZ '2026-03-09 00:00:00+00' - INTERVAL 3600 SECOND
  AND modified_at <= TIMESTAMPTZ '2026-03-09 00:00:00+00'
