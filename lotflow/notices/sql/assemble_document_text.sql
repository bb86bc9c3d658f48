-- Each notice's pages as one text.
SELECT url, count(*) AS pages, string_agg(coalesce(text, ''), chr(10) ORDER BY page_no) AS text
FROM (SELECT DISTINCT * FROM doc_pages)
GROUP BY url
