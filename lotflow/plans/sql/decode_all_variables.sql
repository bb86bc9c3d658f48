-- Variables that are kept in objects read back as if each had been given a column.
SELECT * FROM decode_evolving_schema
