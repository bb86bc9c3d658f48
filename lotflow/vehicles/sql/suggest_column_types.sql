-- For each decoder variable, the narrowest type that holds nine tenths of its values exactly.
WITH texts AS (
    SELECT variable, nullif(value, 'Not Applicable') AS text,
           regexp_full_match(text, '-?[0-9]+(\.[0-9]+)?') AS is_number,
           regexp_full_match(text, '\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?')
               AND try_cast(text AS TIMESTAMP) IS NOT NULL AS is_moment
    FROM decoder_answers
    WHERE variable IS NOT NULL
), sizes AS (
    SELECT variable, count(text) AS value_rows,
           max(length(rtrim(split_part(text, '.', 2), '0'))) FILTER (is_number) AS scale,
           max(length(ltrim(split_part(text, '.', 1), '-0'))) FILTER (is_number) + scale AS digits
    FROM texts
    GROUP BY variable
), trials AS (
    SELECT variable, value_rows, text, unnest([1, 2, 3, 4, 5]) AS preference,
           unnest([CASE WHEN scale = 0 AND digits <= 9 THEN 'int'
                        WHEN scale = 0 AND digits <= 18 THEN 'bigint'
                        WHEN digits <= 38 THEN format('decimal({},{})', digits, scale) END,
                   'boolean', 'date', 'timestamp_ntz', 'string']) AS column_type,
           unnest([is_number,
                   lower(text) IN ('true', 'false', 'yes', 'no'),
                   is_moment AND NOT regexp_matches(text[11:], '[1-9]'),
                   is_moment AND NOT regexp_matches(text[27:], '[1-9]'),
                   true]) AS fits
    FROM texts JOIN sizes USING (variable)
)
SELECT variable, column_type, value_rows, count(text) FILTER (NOT fits) AS rejected_rows,
       min(text) FILTER (NOT fits) AS first_rejected
FROM trials
WHERE column_type IS NOT NULL
GROUP BY variable, value_rows, preference, column_type
HAVING column_type = 'string' OR value_rows > 0 AND 10 * rejected_rows <= value_rows
QUALIFY row_number() OVER (PARTITION BY variable ORDER BY preference) = 1
