-- Each archived reading's name and value as a two-entry map.
SELECT MAP(['tagname', 'value'], [tagname, value]) AS reading FROM tag_archive
