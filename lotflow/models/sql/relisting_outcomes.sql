-- The appearances that the relisting model scores, and whether the vehicle did come back.
SELECT vin, auction_date, bool_or(lienholder IS NOT NULL) AS has_lien,
       EXISTS (SELECT 1 FROM staging s
               WHERE s.vin = l.vin AND s.auction_date - l.auction_date BETWEEN 1 AND 90) AS relisted
FROM identified_lots l
WHERE auction_date BETWEEN DATE '2024-10-01' AND DATE '2025-03-17'
GROUP BY vin, auction_date
