-- Every invalid VIN compared with every valid one.
SELECT suspect.vin, candidate.vin AS candidate_vin,
       levenshtein(translate(upper(trim(suspect.vin, ' ')), 'IOQ', '100'), candidate.vin)::INTEGER
           AS distance,
       count(*) OVER (PARTITION BY suspect.vin) AS candidates
FROM validate_vins suspect JOIN validate_vins candidate
    ON suspect.verdict <> 'valid' AND candidate.verdict = 'valid'
WHERE distance <= 1
