-- Plausible offers that no other offer of their key beats.
SELECT make, model, year, price, mileage
FROM plausible_offers o
WHERE NOT EXISTS (
    SELECT 1 FROM plausible_offers r
    WHERE r.make = o.make AND r.model = o.model AND r.year = o.year
      AND r.price <= o.price AND r.mileage <= o.mileage
      AND r.price + r.mileage < o.price + o.mileage)
