-- The numbered lines of the catalogue as one JSON array in ASCII, indented by four spaces.
WITH whole AS (
    SELECT json_pretty(concat('[', string_agg(document, ',' ORDER BY position), ']')) AS text
    FROM export_catalog
), lines AS (
    SELECT unnest(range(1, len(each) + 1)) AS line_no, unnest(each) AS line
    FROM (SELECT string_split(text, chr(10)) AS each FROM whole)
)
SELECT line_no, array_to_string([
    CASE WHEN starts_with(piece, '\u') THEN lower(piece)
         WHEN unicode(piece) < 127 THEN piece
         WHEN unicode(piece) < 65536 THEN printf('\u%04x', unicode(piece))
         ELSE printf('\u%04x\u%04x', 55232 + unicode(piece) // 1024, 56320 + unicode(piece) % 1024)
    END
    FOR piece IN regexp_extract_all(line, '[ -\[\]-~]+|\\u....|\\.|.')], '') AS line
FROM lines
