-- The first known make in the line of each lot that was read as text.
WITH makes AS (
    SELECT DISTINCT make, regexp_extract_all(upper(make), '[^\t-\r\x85\pZ]+') AS words,
           ' ' || array_to_string(words, ' ') || ' ' AS phrase
    FROM decoded
    WHERE make <> 'Not Applicable'
), heads AS (
    SELECT lots.url, line_no, vin,
           ' ' || regexp_replace(upper(string_split(line, vin)[1]), '[\t-\r\x85\pZ]+', ' ', 'g')
               || ' ' AS head
    FROM select_table_or_fallback lots
        JOIN notice_lines l ON l.url = lots.url AND line_no = position
    WHERE source = 'text'
)
SELECT url, line_no, vin, first(make ORDER BY strpos(head, phrase), len(words) DESC, make) AS make
FROM heads LEFT JOIN makes ON len(words) > 0 AND contains(head, phrase)
GROUP BY url, line_no, vin
