-- The exact number of lots of each lienholder.
SELECT lienholder, count(*) AS lots FROM named_lots WHERE lienholder IS NOT NULL GROUP BY lienholder
