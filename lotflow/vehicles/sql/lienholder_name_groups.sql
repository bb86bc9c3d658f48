-- Every lienholder name with all the names that single edits lead to.
WITH RECURSIVE close_names AS (
    -- The built-in distance counts bytes, so it only narrows the pairs down.
    SELECT a.lienholder AS near, b.lienholder AS far
    FROM lienholder_lots a JOIN lienholder_lots b
        ON abs(length(a.lienholder) - length(b.lienholder)) <= 1
    WHERE least(length(near), length(far)) >= 8 AND levenshtein(near, far) <= 4
), links AS (
    SELECT near, far
    FROM close_names
    WHERE list_bool_or([
        list_has_any([near, near[:cut - 1] || near[cut + 1:]],
                     [far, far[:cut - 1] || far[cut + 1:]])
        FOR cut IN range(1, length(near) + 2)])
), reached (name, member) AS (
    SELECT lienholder, lienholder FROM lienholder_lots
    UNION
    SELECT name, far FROM reached JOIN links ON near = member
)
SELECT name AS lienholder, max(lots) FILTER (member = name) AS lots,
       first(member ORDER BY lienholder_lots.lots DESC, member) AS main_name, count(*) AS group_size
FROM reached JOIN lienholder_lots ON lienholder_lots.lienholder = member
GROUP BY name
