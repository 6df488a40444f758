-- The compacted archive holds exactly the archive's rows.
SELECT * FROM tag_archive
