-- The numbered lines of each notice's text.
SELECT url, generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS line
FROM (SELECT url, string_split(text, chr(10)) AS lines FROM assemble_document_text)
