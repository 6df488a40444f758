-- Distinct samples by raw text, with first arrival and copies.
SELECT tagname, timestamp1, value, confidence, min(processed_timestamp) AS first_arrival, count(*) AS copies
FROM tag_archive GROUP BY tagname, timestamp1, value, confidence
