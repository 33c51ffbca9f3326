-- The stream's final history: every record of every distinct page once; DuckDB form.
SELECT * FROM ({{flatten_feed_pages}})
