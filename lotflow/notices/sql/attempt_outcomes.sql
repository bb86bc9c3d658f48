-- The status that an attempt at each downloaded notice would get.
WITH facts AS (
    SELECT url, reject_reason, date_error,
           url IN (SELECT url FROM usable_tables) AS has_table,
           url IN (SELECT url FROM doc_pages) AS has_text
    FROM validate_responses JOIN notice_url_metadata USING (url)
)
SELECT url,
       CASE WHEN reject_reason IN ('ConnectionError', 'HTTPError') THEN reject_reason
            WHEN reject_reason IS NOT NULL AND NOT has_table THEN reject_reason
            WHEN NOT has_table AND NOT has_text THEN 'Unreadable'
            ELSE coalesce(date_error, 'loaded_url')
       END AS status
FROM facts
