-- Every valid VIN with all the VINs that it reaches through shared plates.
WITH RECURSIVE plates AS (
    SELECT DISTINCT vin, upper(regexp_replace(state, '[^0-9A-Za-z]', '', 'g')) AS issuer,
           upper(regexp_replace(license_plate, '[^0-9A-Za-z]', '', 'g')) AS number
    FROM identified_lots
), links AS (
    SELECT DISTINCT a.vin AS near, b.vin AS far
    FROM plates a JOIN plates b USING (issuer, number)
    WHERE issuer <> '' AND regexp_matches(number, '[0-9]')
), reached (vin, member) AS (
    SELECT vin, vin FROM plates
    UNION
    SELECT vin, far FROM reached JOIN links ON near = member
)
SELECT vin, min(member) AS group_vin, count(*) AS group_size FROM reached GROUP BY vin
