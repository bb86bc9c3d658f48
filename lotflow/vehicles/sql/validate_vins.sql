-- Each staged VIN's verdict and expected check digit.
WITH checked AS (
    SELECT vin, count(*) AS lots,
           list_sum([
               [8, 7, 6, 5, 4, 3, 2, 10, 0, 9, 8, 7, 6, 5, 4, 3, 2][place] * greatest(
                   strpos('123456789', vin[place]), strpos('ABCDEFGH', vin[place]),
                   strpos('JKLMNOPQR', vin[place]), strpos('-STUVWXYZ', vin[place]))
               FOR place IN range(1, 18)]) % 11 AS remainder,
           CASE WHEN vin SIMILAR TO '[0-9A-HJ-NPR-Z]{17}'
                THEN if(remainder = 10, 'X', remainder::VARCHAR) END AS expected_digit
    FROM staging
    GROUP BY vin
)
SELECT vin, lots,
       CASE WHEN length(vin) <> 17 THEN 'length'
            WHEN expected_digit IS NULL THEN 'character'
            WHEN replace(vin, vin[1], '') = '' THEN 'placeholder'
            WHEN vin[9] <> expected_digit THEN 'check_digit'
            ELSE 'valid'
       END AS verdict,
       expected_digit
FROM checked
