SELECT * EXCLUDE published_at REPLACE (published_at AS pubdate) FROM lenient_records
