-- Each notice's lots from its usable table, or else out of its text.
SELECT url, row_no AS position, 'table' AS source, * EXCLUDE (url, row_no)
FROM union_tables_by_header SEMI JOIN usable_tables USING (url)
UNION ALL
SELECT url, line_no, 'text', * EXCLUDE (url, line_no)
FROM parse_lot_lines ANTI JOIN usable_tables USING (url)
