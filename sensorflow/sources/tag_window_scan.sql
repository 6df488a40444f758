-- Window length (minutes) per tag.
SELECT tagname, windowsec FROM tag_windows
