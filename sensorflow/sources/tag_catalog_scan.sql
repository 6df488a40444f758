-- Catalog renamed to the lookup the ingest joins.
SELECT tagid AS tagno, tagname FROM tag_catalog
