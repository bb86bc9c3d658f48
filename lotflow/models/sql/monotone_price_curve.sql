-- The best falling curve: the least, over all starts, of the greatest mean over all ends.
WITH bands AS (
    SELECT make, model, year, mileage // 10000 * 10000 AS band_start, count(*) AS offers,
           sum(price) AS total
    FROM plausible_offers
    GROUP BY ALL
), running AS (
    SELECT *, sum(offers) OVER so_far AS offers_so_far, sum(total) OVER so_far AS total_so_far
    FROM bands
    WINDOW so_far AS (PARTITION BY make, model, year ORDER BY band_start)
), highest AS (
    SELECT make, model, year, band.band_start, band.offers, band.total,
           opening.band_start AS opens_at,
           max((closing.total_so_far - opening.total_so_far + opening.total)
               / (closing.offers_so_far - opening.offers_so_far + opening.offers)) AS mean
    FROM running band
        JOIN running opening USING (make, model, year)
        JOIN running closing USING (make, model, year)
    WHERE band.band_start BETWEEN opening.band_start AND closing.band_start
    GROUP BY ALL
)
SELECT make, model, year, band_start, offers, total / offers AS mean_price,
       min(mean) AS fitted_price
FROM highest
GROUP BY ALL
