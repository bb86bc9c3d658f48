-- The staged lots with the normal form of their lienholder's name.
SELECT *,
       nullif(trim(regexp_replace(upper(lienholder_name), '[^\pL\p{Nd}]+', ' ', 'g')), '')
           AS lienholder
FROM staging
