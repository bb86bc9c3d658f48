-- The lots of the new notices that load.
SELECT * FROM loadable_lots SEMI JOIN new_urls USING (url)
