-- Document lines containing each keyword (exact substring).
WITH lines AS (
  SELECT doc_id, generate_subscripts(string_split(text, chr(10)), 1) AS line_no, unnest(string_split(text, chr(10))) AS line FROM documents
), words AS (SELECT unnest(['tion', 'chen', 'the', 'ist', 'ment']) AS keyword)
SELECT w.keyword, l.doc_id, l.line_no::INTEGER AS line_no, l.line FROM lines l JOIN words w ON contains(l.line, w.keyword)
